"""The batch chain: raw tables -> cleaned tables -> star schema.

Every step replaces its table in one step once the rows are written, so a second
run, or a run restarted from the beginning after a stop, leaves exactly the tables
of one clean run. Each step reads the stored output of the step before it,
which keeps lineage short and lets a failed step be retried on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staylens.operators import cleaning, history, names, nights, star
from staylens.sources.raw import RawTables
from staylens.sources.store import TableStore, inputs_fingerprint

LISTINGS_CLEAN = "listings_clean"
CALENDAR_CLEAN = "calendar_clean"
NEIGHBOURHOODS = "neighbourhoods"
DIM_HOSTS = "dim_hosts"
DIM_LISTINGS = "dim_listings"
FACT_CALENDAR = "fact_calendar"
LISTING_AGGREGATES = "listing_aggregates"
CURRENT_NIGHTS = "current_nights"
LISTING_OBSERVATIONS = "listing_observations"
LISTING_HISTORY = "listing_history"
LISTINGS_REPAIRED = "listings_repaired"

# The name under which the inputs of a finished star schema are noted, and these inputs.
STAR_SCHEMA = "star_schema"
STAR_INPUTS = ("listings", "listing_calendar")

COUNTS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def table_counts(store: TableStore, names: list[str]) -> DataFrame:
    """One row per stored table: its name and row count."""
    rows = [(name, store.row_count(name)) for name in names]
    return store.spark.createDataFrame(rows, COUNTS_SCHEMA)


def run_clean_listings(raw: RawTables, store: TableStore) -> DataFrame:
    return store.write(cleaning.clean_listings(raw.listings()), LISTINGS_CLEAN)


def run_clean_calendar(raw: RawTables, store: TableStore) -> DataFrame:
    """Write the cleaned calendar; a bad key fails the job before anything is committed."""
    return store.write(cleaning.clean_calendar(raw.calendar()), CALENDAR_CLEAN)


def run_merge_nights(raw: RawTables, store: TableStore) -> DataFrame:
    """Merge the landed calendar into the stored current nights; landing it again changes nothing.

    The nights are stored by month, and only the months that the delivery has nights in
    are read and replaced, all in one step.
    """
    arrived = nights.delivered_nights(cleaning.clean_calendar(raw.calendar()))
    month = F.date_format("date", "yyyy-MM")
    # Few dates are left to format after the first distinct.
    dates = arrived.select("date").distinct()
    months = sorted(r["month"] for r in dates.select(month.alias("month")).distinct().collect())
    stored = store.read_parts(CURRENT_NIGHTS, "month", months)
    merged = nights.latest_nights(arrived if stored is None else stored.unionByName(arrived))
    return store.write_parts(merged.withColumn("month", month), CURRENT_NIGHTS, "month", months)


def run_merge_listing_history(raw: RawTables, store: TableStore) -> DataFrame:
    """Merge the landed scrapes into the stored observations and derive every listing's versions anew.

    Versions alone cannot take in a late scrape, as they do not tell on which days a listing
    was seen; the observations can. They are stored by month, and only the months of this
    delivery are replaced. A job stopped before the versions are stored leaves the earlier
    ones, and the next run brings them up to date.
    """
    arrived = history.observed_listings(raw.listings(), raw.listing_snapshots())
    month = F.substring("seen_on", 1, 7)
    months = sorted(r["month"] for r in arrived.select(month.alias("month")).distinct().collect())
    stored = store.read_parts(LISTING_OBSERVATIONS, "month", months)
    merged = history.one_observation_a_day(arrived if stored is None else stored.unionByName(arrived))
    observations = store.write_parts(merged.withColumn("month", month), LISTING_OBSERVATIONS, "month", months)
    return store.write(history.listing_versions(observations), LISTING_HISTORY)


def run_repair_neighbourhood_names(raw: RawTables, store: TableStore) -> DataFrame:
    """Store the cleaned listings under the lookup's neighbourhood names; return what became of each name."""
    repaired = names.repaired_names(cleaning.clean_listings(raw.listings()), raw.neighbourhoods())
    store.write(names.with_repaired_names(repaired), LISTINGS_REPAIRED)
    return repaired.select(
        "listing.id", "listing.last_scraped", F.col("listing.neighbourhood_cleansed").alias("landed_name"), "neighbourhood", "matched"
    )


def run_convert_neighbourhoods(raw: RawTables, store: TableStore) -> DataFrame:
    return store.write(raw.neighbourhoods(), NEIGHBOURHOODS)


def write_dim_hosts(listings_clean: DataFrame, store: TableStore) -> DataFrame:
    return store.write(star.dim_hosts(listings_clean), DIM_HOSTS)


def write_fact_calendar(listings_clean: DataFrame, calendar_clean: DataFrame, store: TableStore) -> DataFrame:
    return store.write(star.fact_calendar(calendar_clean, star.dim_listings(listings_clean)), FACT_CALENDAR)


def run_build_star_schema(listings_clean: DataFrame, calendar_clean: DataFrame, store: TableStore) -> DataFrame:
    """Write dim_hosts, fact_calendar and the enriched dim_listings; return their row counts.

    The per-listing aggregates are written as an intermediate table, merged
    into the listing dimension by listing_id, and dropped afterwards.
    """
    write_dim_hosts(listings_clean, store)
    fact = write_fact_calendar(listings_clean, calendar_clean, store)
    aggregates = store.write_intermediate(star.listing_aggregates(fact), LISTING_AGGREGATES)
    store.write(star.enrich_listings(star.dim_listings(listings_clean), aggregates), DIM_LISTINGS)
    store.drop(LISTING_AGGREGATES)
    return table_counts(store, [DIM_HOSTS, DIM_LISTINGS, FACT_CALENDAR])


def run_star_from_raw(raw: RawTables, store: TableStore) -> DataFrame:
    """Clean listings and calendar, build the star schema and note its inputs; three row counts."""
    inputs = inputs_fingerprint(raw.spark, raw.source_dir, STAR_INPUTS)
    listings_clean = run_clean_listings(raw, store)
    calendar_clean = run_clean_calendar(raw, store)
    counts = run_build_star_schema(listings_clean, calendar_clean, store)
    store.set_inputs(STAR_SCHEMA, inputs)
    return counts


def run_full_rebuild(raw: RawTables, store: TableStore) -> DataFrame:
    """Clean listings, clean calendar, copy the lookup, build the star; six table counts."""
    run_convert_neighbourhoods(raw, store)
    star_counts = run_star_from_raw(raw, store)
    return star_counts.unionByName(table_counts(store, [LISTINGS_CLEAN, CALENDAR_CLEAN, NEIGHBOURHOODS]))


def ensure_star_schema(raw: RawTables, store: TableStore) -> None:
    """Build the star schema unless the stored one is whole and comes from these very inputs."""
    whole = all(store.exists(name) for name in (DIM_HOSTS, DIM_LISTINGS, FACT_CALENDAR))
    if not (whole and store.built_from(STAR_SCHEMA, inputs_fingerprint(raw.spark, raw.source_dir, STAR_INPUTS))):
        run_star_from_raw(raw, store)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to test the jobs above.
# ---------------------------------------------------------------------------

NEIGHBOURHOODS_COPY_SQL = "SELECT neighbourhood, neighbourhood_group FROM neighbourhoods"
