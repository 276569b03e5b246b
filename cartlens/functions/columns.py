"""Reusable Column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python at run time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_ntz(value: _dt.datetime | _dt.date | str) -> Column:
    """A timestamp-without-time-zone literal, independent of the session zone."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: _dt.datetime | _dt.date | str) -> Column:
    """The calendar date of a moment, as a date literal."""
    return F.to_date(ts_ntz(value))


def net_amount(price: str = "product_price", quantity: str = "quantity",
               discount: str = "discount_percentage") -> Column:
    """Net amount of a purchase line: price x quantity x (1 - discount/100).

    Exact decimal arithmetic; NULL when any input is NULL (a NULL discount is
    not read as 0).
    """
    return F.col(price) * F.col(quantity) * (F.lit(1) - F.col(discount) / F.lit(100))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``.

    Counts midnights crossed: 23:59 to 00:01 the next day is 1.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(end), F.to_date(start))


def week_start(ts: Column | str) -> Column:
    """Monday of the calendar week of a moment."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "week")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a moment."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")


def _is_json_string(text: Column) -> Column:
    return F.ltrim(text).startswith('"')


def _is_json_number(text: Column) -> Column:
    return F.ltrim(text).rlike(r"^-?[0-9]")


def json_number(col: str | Column) -> Column:
    """The value of JSON text that holds a number, as a double; else NULL."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(_is_json_number(text), F.try_variant_get(F.try_parse_json(text), "$", "double"))


def json_number_decimal(col: str | Column, precision: int = 38, scale: int = 10) -> Column:
    """The value of JSON number text as an exact decimal; else NULL."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(_is_json_number(text), F.trim(text).try_cast(f"decimal({precision},{scale})"))


def json_text(col: str | Column) -> Column:
    """The unquoted value of JSON text that holds a string; else NULL."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(_is_json_string(text), F.try_variant_get(F.try_parse_json(text), "$", "string"))


def to_json_value(value: Column, numeric: bool) -> Column:
    """Encode a feature value as JSON text: a bare number or a quoted string.

    NULL stays SQL NULL. Numbers keep their exact decimal text.
    """
    if numeric:
        return F.when(value.isNotNull(), value.cast("string"))
    wrapped = F.to_json(F.struct(value.cast("string").alias("v")))
    return F.when(value.isNotNull(), F.regexp_extract(wrapped, r'^\{"v":(.*)\}$', 1))


def md5_bucket(col: str | Column, modulus: int) -> Column:
    """Stable bucket of a text key: first 8 hex digits of its MD5, mod ``modulus``."""
    key = F.col(col) if isinstance(col, str) else col
    head = F.substring(F.md5(key.cast("string")), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(modulus)).cast("int")


def round_half_up(value: Column, digits: int) -> Column:
    """Round half up (away from zero) to ``digits`` decimals, as a double.

    Rounds the decimal form of the value, so 1.005 gives 1.01.
    """
    return F.round(value.cast("decimal(38,12)"), digits).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))
