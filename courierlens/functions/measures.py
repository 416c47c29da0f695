"""The shared order measures, as additive aggregates plus exact finishing steps.

Every report is split in two: an aggregate of additive sums and counts (which
Spark computes with a partial, map-side aggregate before the shuffle, and
which the streaming refresh can keep as state), and a finishing projection
that turns those sums into rates and means.  Rates and means are computed in
decimal arithmetic and rounded once, half away from zero, so no floating
point error can move a value across a rounding boundary.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from courierlens.schema import CANCELLED, DELIVERED

COUNT_TYPE = "decimal(20,0)"
MONEY_TYPE = "decimal(18,2)"

# Names of the additive columns produced by order_measures().
ADDITIVE_MEASURES = [
    "total_orders",
    "cancelled_orders",
    "delivered_orders",
    "revenue_sum",
    "value_count",
    "time_sum",
    "time_count",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: str | Column, den: str | Column, scale: int, factor: int = 1) -> Column:
    """``round(factor * num / den, scale)`` as a double, exact, NULL when den is 0 or NULL.

    Integers are widened to decimals first, so the quotient carries at least
    twelve exact decimals before the single half-away-from-zero rounding.
    """
    n = _col(num)
    d = _col(den)
    if factor != 1:
        n = n * F.lit(factor)
    return F.round(F.try_divide(n, d), scale).cast("double")


def exact_share(part: str | Column, whole: str | Column, scale: int) -> Column:
    """``100 * part / whole`` rounded once to ``scale`` decimals, as a decimal.

    For amounts from 0 up with at most two decimals.  Decimal division may keep as few as
    six decimals, and rounding those again can tip a half; whole-number division can't.
    """
    cents = [(_col(c).cast("decimal(30,2)") * 100).cast("decimal(32,0)") for c in (part, whole)]
    doubled = cents[0] * F.lit(2 * 100 * 10**scale) + cents[1]
    units = F.when(cents[1] > 0, F.call_function("div", doubled, cents[1] * 2))
    return units.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-scale))


def rate_pct(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """Percentage ``100 * part / whole`` of two counts, rounded to ``scale`` decimals."""
    return rounded_ratio(
        _col(part).cast(COUNT_TYPE), _col(whole).cast(COUNT_TYPE), scale, factor=100
    )


def rounded_mean(total: str | Column, count: str | Column, scale: int) -> Column:
    """Mean from a decimal sum and a count, rounded once; NULL for a zero count."""
    return rounded_ratio(_col(total), _col(count).cast(COUNT_TYPE), scale)


def order_measures(prefix_filter: Column | None = None) -> list[Column]:
    """Additive aggregates over raw order rows.

    total_orders counts rows; cancelled/delivered count exact statuses;
    revenue_sum, value_count, time_sum and time_count cover non-NULL order
    values and delivery times of delivered rows only.
    """
    status = F.col("order_status")
    delivered = status == F.lit(DELIVERED)
    value = F.when(delivered, F.col("order_value_inr"))
    minutes = F.when(delivered, F.col("delivery_time_min"))
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(status == F.lit(CANCELLED)).alias("cancelled_orders"),
        F.count_if(delivered).alias("delivered_orders"),
        F.sum(value).alias("revenue_sum"),
        F.count(value).alias("value_count"),
        F.sum(minutes).alias("time_sum"),
        F.count(minutes).alias("time_count"),
    ]


def sum_order_measures() -> list[Column]:
    """Re-aggregate rows that already hold order_measures() columns."""
    return [F.sum(c).alias(c) for c in ADDITIVE_MEASURES]


def revenue(total: str | Column = "revenue_sum") -> Column:
    """Delivered revenue, 0 when a group has no delivered value."""
    return F.coalesce(_col(total), F.lit(0)).cast(MONEY_TYPE)


def finish_order_measures() -> dict[str, Column]:
    """Finishing expressions over order_measures() columns, keyed by output name."""
    return {
        "total_orders": F.col("total_orders").cast("bigint"),
        "delivered_orders": F.col("delivered_orders").cast("bigint"),
        "cancelled_orders": F.col("cancelled_orders").cast("bigint"),
        "cancellation_rate_pct": rate_pct("cancelled_orders", "total_orders"),
        "revenue_inr": revenue(),
        "avg_order_value_inr": rounded_mean("revenue_sum", "value_count", 2),
        "avg_delivery_time_min": rounded_mean("time_sum", "time_count", 1),
    }
