"""Dear and cheap nights for the same listing, whatever listings are on offer that night."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

INDEX_SCHEMA = StructType(
    [StructField("date", DateType()), StructField("nights", LongType()), StructField("avg_price", DoubleType()), StructField("price_factor", DoubleType())]
)
EPOCH = date(1970, 1, 1)
# Listings whose nights are laid out as one matrix at a time.
ROWS = 1000


def _equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's share in the least-squares equations of the date effects.

    Once a listing's own effect is taken out, two dates share 1/n of each listing with
    n nights that has both. Rows with equal dates also carry the date's nights, prices
    and deviations from the listings' means.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            nights = batch["nights"].slice(at, ROWS)
            sizes = np.diff(nights.offsets.to_numpy())
            cells = nights.flatten()
            days, column = np.unique(cells.field("day").to_numpy(), return_inverse=True)
            price = cells.field("price").to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            level = np.log(price)
            deviation = level - (np.bincount(row, level, len(sizes)) / sizes)[row]
            present = np.zeros((len(sizes), len(days)))
            present[row, column] = 1 / np.sqrt(sizes[row])
            shared = present.T @ present
            a, b = np.nonzero(np.triu(shared))
            same = a == b
            sums = [np.where(same, np.bincount(column, w, len(days))[a], 0.0) for w in (None, price, deviation)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (days[a], days[b], shared[a, b], sums[0].astype(np.int64), *sums[1:])],
                names=["day", "other", "shared", "nights", "price", "deviation"],
            )


def date_effects(shared: np.ndarray, nights: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """The least-squares effect of each date, with mean 0 in every group of dates that listings link."""
    effects, left = np.zeros(len(nights)), np.ones(len(nights), bool)
    while left.any():
        group = np.zeros(len(nights), bool)
        edge = np.flatnonzero(left)[:1]
        while len(edge):
            group[edge] = True
            edge = np.flatnonzero((shared[edge] > 0).any(axis=0) & ~group)
        left &= ~group
        own = np.diag(nights[group]) - shared[np.ix_(group, group)]
        # The equations leave the mean open; this adds the one that sets it to 0.
        own += nights[group].mean() / group.sum()
        effects[group] = np.linalg.solve(own, deviation[group])
    return effects


def seasonal_price_index(nights: DataFrame) -> DataFrame:
    """Per date: priced nights, their mean price and how dear the date is for the same listings.

    The logarithm of a night's price is taken as an effect of its listing plus one of its
    date, fitted by least squares; price_factor is the date's effect against the average
    date. nights holds one row per listing and date. Spark sums up the equations; the
    driver solves them, with one row and column per calendar date, however many listings there are.
    """
    priced = nights.filter(F.col("nightly_price") > 0)
    night = F.struct(F.unix_date("date").alias("day"), F.col("nightly_price").alias("price"))
    # Dealt out first, since lists of the few nights that a listing has in each task would save nothing.
    dealt = priced.select("listing_id", night.alias("night")).repartition("listing_id")
    by_listing = dealt.groupBy("listing_id").agg(F.collect_list("night").alias("nights")).select("nights")
    parts = by_listing.mapInArrow(_equations, "day int, other int, shared double, nights long, price double, deviation double")
    sums = [F.sum(c).alias(c) for c in ("shared", "nights", "price", "deviation")]
    cells = parts.groupBy("day", "other").agg(*sums).toPandas()
    spark = nights.sparkSession
    if cells.empty:
        return spark.createDataFrame([], INDEX_SCHEMA)
    dates = cells[cells["day"] == cells["other"]].sort_values("day")
    days = dates["day"].to_numpy()
    shared = np.zeros((len(days), len(days)))
    a, b = np.searchsorted(days, cells["day"]), np.searchsorted(days, cells["other"])
    shared[a, b] = shared[b, a] = cells["shared"]
    count = dates["nights"].to_numpy()
    factors = np.exp(date_effects(shared, count.astype(float), dates["deviation"].to_numpy()))
    index = pd.DataFrame({
        "date": [EPOCH + timedelta(int(d)) for d in days],
        "nights": count,
        "avg_price": dates["price"].to_numpy() / count,
        "price_factor": factors,
    })
    return spark.createDataFrame(index, INDEX_SCHEMA)
