"""Decimal rounding with the half-up rule applied to the scaled double.

round_half_up(x, d) rounds x * 10^d to a whole number, halves away from zero,
then divides back. Scaling first keeps the binary value of x: 57/800 is
0.071249999..., so it becomes 0.0712, where Spark's own round(x, 4) would see
the decimal text 0.07125 and give 0.0713.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, places: int) -> Column:
    scale = float(10**places)
    return F.round(value * F.lit(scale)) / F.lit(scale)
