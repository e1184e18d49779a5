"""One function per named query, each taking (spark, source_dir) and returning a DataFrame.

source_dir is a folder of landed Parquet tables (listings, listing_calendar,
neighbourhoods, scoring_requests). Queries that only read return one lazy
plan over those tables; jobs that write tables put them in the shared store
of that dataset (see staylens.config.storage_root) and return what they wrote.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from staylens.config import ensure_checkpoint_dir
from staylens.operators import (
    cleaning,
    distributions,
    drift,
    history,
    inference,
    market,
    pricing,
    quality,
    seasons,
    segments,
)
from staylens.plans import batch, reports, training
from staylens.sources.raw import RawTables
from staylens.sources.store import TableStore, inputs_fingerprint, landed_files
from staylens.streaming import calendar as calendar_stream
from staylens.streaming import scoring as scoring_stream_jobs


# --- parsing and cleaning ----------------------------------------------------


def parse_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw listing with its price text and the parsed nightly price (NULL when not a plain number)."""
    return cleaning.parsed_prices(RawTables(spark, source_dir).listings())


def parse_percent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw listing with its host response and acceptance rates as fractions."""
    return cleaning.parsed_rates(RawTables(spark, source_dir).listings())


def parse_host_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw listing with its host_since text and the parsed date."""
    return cleaning.parsed_host_since(RawTables(spark, source_dir).listings())


def impute_bed_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact-median fill values for missing bedrooms and beds, over all raw listings."""
    return cleaning.bed_medians(RawTables(spark, source_dir).listings())


def approx_bed_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch medians of raw bedrooms and beds, a fill value that scales to any row count."""
    return cleaning.approx_bed_medians(RawTables(spark, source_dir).listings())


# --- star schema (read-only views) ---------------------------------------------


# --- market -------------------------------------------------------------------


# --- distributions ----------------------------------------------------------------


# --- price statistics ----------------------------------------------------------------


# --- jobs that write tables ----------------------------------------------------------


def _job(spark: SparkSession, source_dir: str) -> tuple[RawTables, TableStore]:
    return RawTables(spark, source_dir), TableStore.for_dataset(spark, source_dir)


def clean_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: clean the raw listings and store them as the cleaned listings table."""
    raw, store = _job(spark, source_dir)
    return batch.run_clean_listings(raw, store)


def clean_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: type the raw calendar and store it as the cleaned calendar table."""
    raw, store = _job(spark, source_dir)
    return batch.run_clean_calendar(raw, store)


def convert_neighbourhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: store the neighbourhood lookup unchanged."""
    raw, store = _job(spark, source_dir)
    return batch.run_convert_neighbourhoods(raw, store)


def repair_neighbourhood_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: bring the neighbourhood names of cleaned listings into the lookup's spelling; landed and repaired names."""
    return batch.run_repair_neighbourhood_names(*_job(spark, source_dir))


def dim_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: store the host dimension, one row per distinct host attribute tuple."""
    raw, store = _job(spark, source_dir)
    return batch.write_dim_hosts(cleaning.clean_listings(raw.listings()), store)


def fact_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: store the calendar fact, nights of known listings with price and occupied flag."""
    raw, store = _job(spark, source_dir)
    return batch.write_fact_calendar(
        cleaning.clean_listings(raw.listings()), cleaning.clean_calendar(raw.calendar()), store
    )


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: clean both inputs and build the star schema; row counts of the three tables."""
    return batch.run_star_from_raw(*_job(spark, source_dir))


def enrich_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: build the star schema and return the stored, enriched listing dimension."""
    raw, store = _job(spark, source_dir)
    batch.run_star_from_raw(raw, store)
    return store.read(batch.DIM_LISTINGS)


def full_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: the whole batch chain from raw tables to star schema; row counts of all six tables."""
    raw, store = _job(spark, source_dir)
    return batch.run_full_rebuild(raw, store)


# --- price model ---------------------------------------------------------------------


def validate_scoring_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed price request with whether it meets the input limits."""
    return pricing.validate_scoring_rows(RawTables(spark, source_dir).scoring_requests())


# --- segments --------------------------------------------------------------------------


# --- streams ---------------------------------------------------------------------------


def _stream_run(store: TableStore, name: str) -> tuple[str, str]:
    """A fresh (output, checkpoint) pair for one replay of the landed table as a stream."""
    run = f"streams/{name}/run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return store.path(f"{run}/output"), store.path(f"{run}/checkpoint")


def _stored_dimension(spark: SparkSession, source_dir: str) -> tuple[TableStore, DataFrame]:
    raw, store = _job(spark, source_dir)
    batch.ensure_star_schema(raw, store)
    return store, store.read(batch.DIM_LISTINGS)


def calendar_stream_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the landed calendar as a stream into a new cleaned-calendar sink."""
    store = TableStore.for_dataset(spark, source_dir)
    output, checkpoint = _stream_run(store, "calendar_clean")
    source = calendar_stream.calendar_source(spark, *landed_files(spark, source_dir, "listing_calendar"))
    calendar_stream.start_clean_stream(source, output, checkpoint).awaitTermination()
    return spark.read.parquet(output)


def calendar_stream_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the landed calendar as a stream joined to the stored listing dimension."""
    store, dim = _stored_dimension(spark, source_dir)
    output, checkpoint = _stream_run(store, "fact_calendar")
    source = calendar_stream.calendar_source(spark, *landed_files(spark, source_dir, "listing_calendar"))
    calendar_stream.start_fact_stream(source, dim, output, checkpoint).awaitTermination()
    return spark.read.parquet(output)


def calendar_stream_listing_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the landed calendar as a stream keeping per-listing occupancy and revenue current."""
    store, dim = _stored_dimension(spark, source_dir)
    output, checkpoint = _stream_run(store, "listing_occupancy")
    source = calendar_stream.calendar_source(spark, *landed_files(spark, source_dir, "listing_calendar"))
    calendar_stream.start_listing_occupancy_stream(source, dim, output, checkpoint).awaitTermination()
    return calendar_stream.listing_occupancy(spark, output)


def calendar_stream_daily_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the landed calendar as a stream keeping the nightly mean price current."""
    store, dim = _stored_dimension(spark, source_dir)
    output, checkpoint = _stream_run(store, "daily_price")
    source = calendar_stream.calendar_source(spark, *landed_files(spark, source_dir, "listing_calendar"))
    calendar_stream.start_daily_price_stream(source, dim, output, checkpoint).awaitTermination()
    return calendar_stream.daily_avg_price(spark, output)


# --- reports ---------------------------------------------------------------------------


def eda_chart_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: write the exploratory chart datasets from the stored star schema; their row counts."""
    raw, store = _job(spark, source_dir)
    batch.ensure_star_schema(raw, store)
    return reports.run_eda_chart_data(store)


def dashboard_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: write every dashboard page dataset from the stored tables; their row counts."""
    raw, store = _job(spark, source_dir)
    batch.ensure_star_schema(raw, store)
    training.run_listing_segmentation(pricing.price_features(store.read(batch.DIM_LISTINGS)), store)
    return reports.run_dashboard_datasets(store)


# --- data quality ----------------------------------------------------------------------


def rescraped_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing ids scraped on more than one day, with their distinct prices."""
    return quality.rescraped_listings(RawTables(spark, source_dir).listings())


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: rows checked and failed per rule of the landed tables; failing rows are set aside."""
    return reports.run_data_quality_report(*_job(spark, source_dir))


# --- current nights and history ------------------------------------------------------------


def merge_calendar_scrapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: merge the landed calendar into the stored table of one current row per listing and night."""
    return batch.run_merge_nights(*_job(spark, source_dir))


def listing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: merge the landed scrapes into the stored history of each listing's price and room type."""
    return batch.run_merge_listing_history(*_job(spark, source_dir))


def supply_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings present, new, returned and gone per scrape month and room type."""
    raw = RawTables(spark, source_dir)
    return history.supply_turnover(raw.listings(), raw.listing_snapshots())


def stored_market_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures by neighbourhood and room type from the stored star schema, without a rebuild."""
    _, dim = _stored_dimension(spark, source_dir)
    return market.market_drilldown(dim)


# --- price guides ----------------------------------------------------------------------------
