"""Documents with columns of their own, whatever these are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def own_columns(docs: DataFrame) -> Column:
    """All columns of the documents as one struct, own, so that no other column can clash with them."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own")


def with_text(rows: DataFrame, like: DataFrame, changed: Column, text: Column) -> DataFrame:
    """The documents in the struct own, in the columns of like, with a new text where it has changed.

    n_chars, where present, is brought up to date for changed texts.
    """
    new = {"text": text}
    if "n_chars" in like.columns:
        new["n_chars"] = F.char_length(text).cast(like.schema["n_chars"].dataType)
    own = {c: F.col("own").getField(c) for c in like.columns}
    return rows.select(*((F.when(changed, new[c]).otherwise(own[c]) if c in new else own[c]).alias(c) for c in like.columns))


def free_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores added as long as the documents have such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
