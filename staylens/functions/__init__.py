"""Column expressions and small scalar helpers."""

from staylens.functions.parsing import (
    availability_flag,
    parse_currency,
    parse_percent,
    parse_plain_number,
    parse_ymd_date,
    required_key,
)
from staylens.functions.rounding import round_half_up

__all__ = [
    "availability_flag",
    "parse_currency",
    "parse_percent",
    "parse_plain_number",
    "parse_ymd_date",
    "required_key",
    "round_half_up",
]
