"""Calendar rows as they arrive: cleaning, the growing fact, and running aggregates.

Sources are file streams over a landing folder of Parquet files. Exactly-once
delivery comes from Spark itself: the file source records which files each
micro-batch read, the Parquet sink commits each batch in its metadata log, and
tables of running totals note the last batch they contain. A query stopped at any
point and started again with the same checkpoint resumes after the last
committed batch, so no row is lost or repeated.

No watermark is set: late calendar batches are counted like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylens.operators import cleaning, market, star
from staylens.sources.raw import CALENDAR_SCHEMA
from staylens.sources.store import TableStore


def calendar_source(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of raw calendar rows from the Parquet files landing in folder."""
    reader = spark.readStream.schema(CALENDAR_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_clean_stream(
    raw_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append cleaned rows to the Parquet table at sink; a bad key stops the stream with an error."""
    writer = (
        cleaning.clean_calendar(raw_stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def fact_rows(raw_stream: DataFrame, listings_dim: DataFrame) -> DataFrame:
    """Cleaned arriving nights joined to the stored listing dimension, as fact rows."""
    return star.fact_calendar(cleaning.clean_calendar(raw_stream), listings_dim)


def start_fact_stream(
    raw_stream: DataFrame, listings_dim: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append fact rows of known listings to the Parquet table at sink."""
    writer = (
        fact_rows(raw_stream, listings_dim)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


# The name of the result table in the folder of a totals stream.
TOTALS = "totals"


def _start_totals_stream(
    raw_stream: DataFrame,
    totals: Callable[[DataFrame], DataFrame],
    add: Callable[[DataFrame], DataFrame],
    folder: str,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    """Merge the totals of each micro-batch into one stored table, which readers find ready at any time.

    The table is replaced in one step together with the number of the batch, so a batch
    run again after a failure is not counted twice. Its size, and so the work per batch,
    depends on the number of keys, not on how many batches came before. A stream that
    starts from a new checkpoint reads its source anew and starts the table anew.
    """
    store = TableStore(raw_stream.sparkSession, folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        arrived = totals(cleaning.clean_calendar(batch))
        state = store.current(TOTALS)
        writer, _, last = (state.note if state else "").rpartition(" ")
        if state and writer == checkpoint:
            if int(last) >= batch_id:
                return
            arrived = store.read(TOTALS).unionByName(arrived)
        store.write(add(arrived), TOTALS, note=f"{checkpoint} {batch_id}")

    # A batch reaches merge with all columns of the stream read, so the others are left out before.
    needed = raw_stream.select("listing_id", "date", "available")
    return _run(needed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), available_now)


def start_listing_occupancy_stream(
    raw_stream: DataFrame, listings_dim: DataFrame, result: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep one row of totals per listing; each batch is folded per listing before the join."""
    return _start_totals_stream(
        raw_stream,
        lambda rows: star.listing_totals(rows, listings_dim),
        star.add_listing_totals,
        result,
        checkpoint,
        available_now,
    )


def listing_occupancy(spark: SparkSession, result: str) -> DataFrame:
    """Current occupancy and revenue per listing, as the occupancy stream has stored them."""
    return star.listing_aggregates_from_totals(TableStore(spark, result).read(TOTALS))


def start_daily_price_stream(
    raw_stream: DataFrame, listings_dim: DataFrame, result: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep one row of totals per night; each batch is folded per listing and night before the join."""
    return _start_totals_stream(
        raw_stream,
        lambda rows: star.daily_totals_by_listing_first(rows, listings_dim),
        star.add_daily_totals,
        result,
        checkpoint,
        available_now,
    )


def daily_avg_price(spark: SparkSession, result: str) -> DataFrame:
    """Current mean price per night, in date order, as the daily price stream has stored it."""
    return market.daily_avg_price(TableStore(spark, result).read(TOTALS))
