"""Column builders: derived keys, flags and exactly rounded measures."""

from courierlens.functions.columns import (
    empty_to_null,
    hour_of_day,
    is_cancelled,
    is_delivered,
    month_key,
    week_start,
)
from courierlens.functions.measures import (
    finish_order_measures,
    order_measures,
    rate_pct,
    rounded_mean,
    rounded_ratio,
    sum_order_measures,
)

__all__ = [
    "empty_to_null",
    "finish_order_measures",
    "hour_of_day",
    "is_cancelled",
    "is_delivered",
    "month_key",
    "order_measures",
    "rate_pct",
    "rounded_mean",
    "rounded_ratio",
    "sum_order_measures",
    "week_start",
]
