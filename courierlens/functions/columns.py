"""Scalar Column builders shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed into scans where Catalyst can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courierlens.schema import CANCELLED, DELIVERED

# order_time must be exactly HH:mm:ss with a 00-23 hour, 00-59 minute and second.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(date: str | Column = "order_date") -> Column:
    """Order month as ``yyyy-MM`` text; NULL for a NULL date."""
    return F.date_format(_col(date), "yyyy-MM")


def hour_of_day(time: str | Column = "order_time") -> Column:
    """Hour 0-23 of an ``HH:mm:ss`` text, NULL when the text is not exactly that form."""
    t = _col(time)
    return F.when(t.rlike(TIME_PATTERN), F.substring(t, 1, 2).cast("int"))


def week_start(date: str | Column = "order_date") -> Column:
    """The Monday on or before a date (ISO weeks); NULL for a NULL date."""
    d = _col(date)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def is_cancelled(status: str | Column = "order_status") -> Column:
    """True only for the exact status 'Cancelled'; NULL status gives false."""
    return F.coalesce(_col(status) == F.lit(CANCELLED), F.lit(False))


def is_delivered(status: str | Column = "order_status") -> Column:
    """True only for the exact status 'Delivered'; NULL status gives false."""
    return F.coalesce(_col(status) == F.lit(DELIVERED), F.lit(False))


def empty_to_null(c: str | Column) -> Column:
    """Exactly empty text becomes NULL; every other value, spaces included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def clip(x: str | Column, lo, hi) -> Column:
    """Bound a number to [lo, hi], keeping NULL as NULL."""
    v = _col(x)
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(lo)), F.lit(hi)))
