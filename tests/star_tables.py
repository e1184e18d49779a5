"""The star schema's tables in plain Python, as views for reference SQL and to compare the operators with."""

from __future__ import annotations
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

from staylens.operators.cleaning import CLEAN_CALENDAR_SQL, CLEAN_LISTINGS_SQL

FACT = pa.schema([("listing_id", pa.int64()), ("date", pa.date32()), ("available", pa.int8()), ("price", pa.float64()), ("occupied", pa.int32())])
AGGREGATES = pa.schema(
    [("listing_id", pa.int64()), ("total_days", pa.int64()), ("occupied_days", pa.int64()), ("occupancy_rate", pa.float64()), ("estimated_revenue", pa.float64())]
)
HOSTS = ["host_id", "host_name", "host_since", "host_location", "host_response_time", "host_response_rate", "host_acceptance_rate", "host_is_superhost"]
RENAMED = {"id": "listing_id", "neighbourhood_cleansed": "neighbourhood", "price": "listing_price"}
LISTINGS = ["id", "name", "host_id", "neighbourhood_cleansed", "room_type", "property_type", "accommodates", "bedrooms", "beds", "price", "latitude", "longitude", "amenities"]


def half_up(value: float, places: int) -> float:
    scaled = Decimal(repr(value * 10**places)).quantize(Decimal(1), ROUND_HALF_UP)
    return float(scaled) / 10**places
