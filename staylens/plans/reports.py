"""Report jobs: the chart datasets and the dashboard page datasets, written as tables.

Both read the stored star schema (and the stored segment profiles), so the
figures a chart or page shows are exactly those of the published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staylens.operators import distributions, market, quality
from staylens.plans import batch, training
from staylens.sources.documents import read_profiles_document
from staylens.sources.raw import RawTables
from staylens.sources.store import TableStore

COUNTS_SCHEMA = StructType([StructField("dataset", StringType()), StructField("row_count", LongType())])


def _write_all(store: TableStore, folder: str, datasets: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for name, df in datasets.items():
        store.write(df, f"{folder}/{name}")
        rows.append((name, store.row_count(f"{folder}/{name}")))
    return store.spark.createDataFrame(rows, COUNTS_SCHEMA)


def run_eda_chart_data(store: TableStore) -> DataFrame:
    """Write histogram, density, box figures, outliers and the nightly price series."""
    dim = store.read(batch.DIM_LISTINGS)
    fact = store.read(batch.FACT_CALENDAR)
    capped = market.price_cap(dim).cache()
    box = distributions.price_box_stats(capped).cache()
    try:
        return _write_all(
            store,
            "charts",
            {
                "price_histogram": distributions.price_histogram(capped),
                "price_kde": distributions.price_kde(capped),
                "price_box_stats": box,
                "price_outliers": distributions.price_outliers(dim, box),
                "daily_avg_price": market.daily_avg_price_from_fact(fact),
            },
        )
    finally:
        box.unpersist()
        capped.unpersist()


def run_dashboard_datasets(store: TableStore) -> DataFrame:
    """Write the dashboard page datasets, segment profiles read from the stored document."""
    dim = store.read(batch.DIM_LISTINGS)
    fact = store.read(batch.FACT_CALENDAR)
    return _write_all(
        store,
        "dashboard",
        {
            "market_overview": market.market_overview(dim),
            "price_cap": market.price_cap(dim),
            "daily_avg_price": market.daily_avg_price_from_fact(fact),
            "map_points": market.map_points(dim),
            "neighbourhood_ranking": market.neighbourhood_ranking(dim),
            "listing_segmentation": read_profiles_document(store.spark, store.path(training.SEGMENT_PROFILES)),
        },
    )


QUALITY_SCHEMA = "table_name string, rule string, rows_checked bigint, rows_failed bigint"


def run_data_quality_report(raw: RawTables, store: TableStore) -> DataFrame:
    """Set aside every landed row that breaks a rule, with its rules, and count rows per rule.

    The rows of each table go to quarantine/<table>; the landed tables stay as they are.
    """
    listings, calendar, requests = raw.listings(), raw.calendar(), raw.scoring_requests()
    checked = {
        "listings": (listings, quality.checked_listings(listings, raw.neighbourhoods())),
        "listing_calendar": (calendar, quality.checked_calendar(calendar, listings)),
        "scoring_requests": (requests, quality.checked_requests(requests)),
    }
    report = []
    for table, (landed, rows) in checked.items():
        aside = store.write(rows.filter(F.size("broken_rules") > 0), f"quarantine/{table}")
        failed = dict(aside.select(F.explode("broken_rules").alias("rule")).groupBy("rule").count().collect())
        total = landed.count()
        report += [(table, rule, total, failed.get(rule, 0)) for rule in quality.LANDED_RULES[table]]
    return store.spark.createDataFrame(report, QUALITY_SCHEMA)


def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"


def run_map_density_tiles(enriched: DataFrame, store: TableStore) -> DataFrame:
    """Store the density map's tiles for the dashboard, in place of earlier ones."""
    return store.write(market.density_tiles(market.map_points(enriched)), "dashboard/map_density_tiles")


EDA_CHART_COUNTS_SQL = "\nUNION ALL ".join(
    _count_of(name, sql)
    for name, sql in (
    )
)

DASHBOARD_COUNTS_SQL = "\nUNION ALL ".join(
    [
        _count_of(name, sql)
        for name, sql in (
        )
    ]
    + ["SELECT 'listing_segmentation' AS dataset, CAST(3 AS BIGINT) AS row_count"]
)

