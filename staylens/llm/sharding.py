"""Contiguous shards of nearly equal bytes.

Rows are range-partitioned by id. The bytes of each partition are summed, the
few partition totals are turned into global offsets, and each partition adds its
own running sum. A row's shard follows from where its middle byte lies between 0
and the total, so every shard gets an equal share of bytes, up to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.config import ensure_checkpoint_dir

# Bytes that a row takes besides its text.
ROW_OVERHEAD = 16


def shard_by_bytes(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal documents out to shards 0 to shards - 1 in the order of doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32 (of the
    UTF-8 bytes), shard and slot (0, 1, 2 ... within the shard). A null text counts
    as empty; rows with a null doc_id come first; rows with equal ids are ordered by
    checksum and then arbitrarily. Each row counts, repeated ones too. A text larger
    than a shard's share can leave a neighbouring shard empty. Only these small
    columns are shuffled, never the texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # Range bounds are sampled anew by each job, so the partitions are fixed once.
    ranged = rows.repartitionByRange("doc_id", "text_crc32", "_row").withColumn("_part", F.spark_partition_id()).checkpoint()

    # One row per partition of the range shuffle, with what lies before it.
    totals = ranged.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(everything).alias("_all"),
    )
    order = Window.partitionBy("_part").orderBy("doc_id", "text_crc32", "_row")
    placed = ranged.join(F.broadcast(before), "_part").select(
        "doc_id",
        "size",
        "text_crc32",
        (F.col("_bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))).alias("_end"),
        (F.col("_rows_before") + F.row_number().over(order) - 1).alias("_index"),
        "_all",
    )
    # The row's middle byte, doubled to stay whole, against the doubled total.
    placed = placed.withColumn("shard", F.expr(f"cast((2 * _end - size) * {int(shards)} div (2 * _all) as int)"))
    first = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_index") - F.col("_first")).alias("slot")
    )
