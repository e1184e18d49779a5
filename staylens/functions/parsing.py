"""Text-to-value parsing as built-in Column expressions (no Python UDFs).

Every parser here is a composition of JVM functions, so it stays inside
whole-stage code generation and is safe on any number of rows.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. 'nan', 'inf', '1_000', '12d' and hex do not match.
PLAIN_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Year-month-day with a four-digit year and one- or two-digit month and day.
# The end anchor is strict: '$' would also match before a final line break.
YMD_TEXT = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Numbers too short to overflow and without an exponent, which nearly all texts are.
SHORT_NUMBER = r"\A[0-9]{1,15}(?:\.[0-9]{1,15})?\z"

# The same after one dollar sign, as nearly all prices are.
SHORT_PRICE = r"\A\$[0-9]{1,15}(?:\.[0-9]{1,15})?\z"

_MAX_FINITE = sys.float_info.max


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_plain_number(text: Column | str) -> Column:
    """Finite double from text holding only a plain decimal number, else NULL.

    Surrounding spaces, tabs and line breaks are ignored. Overflowing values
    such as '1e400' give NULL, so the result is never NaN or infinite. Short numbers
    take one pattern check; the full rules, several times as costly, see only the rest.
    """
    c = _col(text)
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    value = F.when(stripped.rlike("^" + PLAIN_NUMBER + "$"), stripped.try_cast("double"))
    finite = F.when(F.abs(value) <= F.lit(_MAX_FINITE), value)
    return F.when(c.rlike(SHORT_NUMBER), c.try_cast("double")).otherwise(finite)


def parse_currency(text: Column | str) -> Column:
    """Price text such as '$1,200.00' to 1200.0: drop every '$' and ',', then parse.

    Short prices without a comma need no characters replaced, which costs more than the parsing.
    """
    c = _col(text)
    return F.when(c.rlike(SHORT_PRICE), F.substring(c, 2, 31).try_cast("double")).otherwise(
        parse_plain_number(F.translate(c, "$,", ""))
    )


def parse_percent(text: Column | str) -> Column:
    """Rate text such as '95%' to 0.95: drop every '%', parse, divide by 100. No range check."""
    return parse_plain_number(F.translate(_col(text), "%", "")) / F.lit(100.0)


def parse_ymd_date(text: Column | str) -> Column:
    """Date from 'yyyy-M-d' text; other layouts and impossible dates give NULL.

    The pattern check admits only year-month-day digits, so Spark's own
    string-to-date cast (which would also take '2020' or a trailing time) sees
    nothing else; it is a plain parser, much cheaper per row than a formatter.
    """
    c = _col(text)
    return F.when(c.rlike(YMD_TEXT), c.try_cast("date"))


def availability_flag(text: Column | str) -> Column:
    """1 when the text is exactly 't', otherwise 0 ('f', 'T', NULL all give 0); never NULL."""
    return F.when(_col(text) == F.lit("t"), F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def required_key(value: Column | str, name: str) -> Column:
    """Cast a key to bigint and fail the query when it is NULL or not numeric."""
    c = _col(value)
    key = c.try_cast("bigint")
    return F.when(
        key.isNull(),
        F.raise_error(F.concat(F.lit(f"{name} is missing or not numeric: "), F.coalesce(c.cast("string"), F.lit("NULL")))),
    ).otherwise(key)
