"""Which documents models may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents (by a checksum of the id) that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About per_class rows of each class, by a hash of doc_id; all rows of smaller classes.

    Equal ids are taken or left together. There must be few classes: one count each
    comes to the driver.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.lit(False)
    for name, count in sizes.items():
        wanted = wanted | ((F.col(label) == F.lit(name)) & (share * count < per_class))
    return rows.filter(wanted)
