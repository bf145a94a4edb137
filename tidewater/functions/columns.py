"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.model import MONEY

# Event types the reports recognise, in their canonical upper-case spelling.
PRODUCT_VIEW = "PRODUCT_VIEW"
ADD_TO_CART = "ADD_TO_CART"
PURCHASE = "PURCHASE"


def columns_ddl(schema: T.StructType) -> str:
    """The columns of ``schema`` as they stand in a ``CREATE TABLE`` statement, all nullable."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(c: str | Column) -> Column:
    """Text with surrounding white space removed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(col_of(c)))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    return F.trunc(col_of(c), "MM")


def line_total(qty: str | Column = "qty", unit_price: str | Column = "unit_price") -> Column:
    """Exact ``qty * unit_price`` (int times decimal(10,2) gives decimal(21,2))."""
    return col_of(qty) * col_of(unit_price)


def amount_or_zero(c: str | Column = "amount") -> Column:
    """A missing amount counts as zero, keeping the decimal type."""
    return F.coalesce(col_of(c), F.lit(0).cast(MONEY))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` of zone-less timestamps.

    ``timestamp_diff`` on ``timestamp_ntz`` ignores the session time zone, so
    a daylight-saving change never shifts the result.
    """
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down; NULL if either is NULL."""
    micros = micros_between(start, end)
    whole = micros - F.pmod(micros, F.lit(1_000_000))
    return (whole / 1_000_000).cast("bigint")


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def as_instant(c: str | Column) -> Column:
    """A zone-less timestamp as the instant with the same UTC wall clock.

    Streaming watermarks and windows need ``timestamp``; going through UTC
    microseconds keeps the mapping independent of the session time zone, so
    hour windows align with wall-clock hours.
    """
    return F.timestamp_micros(epoch_micros(c))


def as_wall_clock(c: str | Column) -> Column:
    """The inverse of ``as_instant``: back to a zone-less timestamp."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(col_of(c)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
