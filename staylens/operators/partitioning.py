"""Partition sizing for data that iterative MLlib fits scan many times."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Rows per partition for narrow model inputs (a few doubles per row).
ROWS_PER_PARTITION = 100_000


def cached_for_iteration(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """df cached in about rows / rows_per_partition partitions.

    Each boosting round or Lloyd iteration is a Spark job over every
    partition, so tiny partitions cost scheduling time on every pass, while
    large inputs still spread over the whole cluster.
    """
    staged = df.cache()
    rows = staged.count()
    target = max(1, math.ceil(rows / rows_per_partition))
    current = staged.rdd.getNumPartitions()
    if target == current:
        return staged
    sized = (staged.coalesce(target) if target < current else staged.repartition(target)).cache()
    sized.count()
    staged.unpersist()
    return sized
