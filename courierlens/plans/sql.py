"""SQL text fragments used to state report results as plain SQL.

The reports carry a SQL statement of what they compute, over views named
``delivery_orders`` and ``city_dim``.  Rounding there is done on integers
(values scaled to whole cents, tenths or counts), so the statement states
the exact half-away-from-zero result without floating point error.
"""

from __future__ import annotations


def round_div(num: str, den: str, scale: int) -> str:
    """round(num / den, scale), half away from zero, for integer-valued expressions."""
    f = 10**scale
    n = f"(({num})::HUGEINT)"
    d = f"(({den})::HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {f} + abs({d})) // (2 * abs({d})))) / {f} END)"
    )


def rate(part: str, whole: str, scale: int = 2) -> str:
    """100 * part / whole, rounded."""
    return round_div(f"100 * ({part})", whole, scale)


def mean(scaled_sum: str, count: str, in_scale: int, out_scale: int) -> str:
    """Mean of values whose sum was taken after scaling by 10^in_scale."""
    return round_div(scaled_sum, f"({count}) * {10**in_scale}", out_scale)


def count_if(pred: str) -> str:
    """Rows where ``pred`` is true; 0 when none (a NULL predicate does not count)."""
    return f"count(CASE WHEN {pred} THEN 1 END)"


DELIVERED = "order_status = 'Delivered'"
CANCELLED = "order_status = 'Cancelled'"

# Additive measures over order rows: n rows, c cancelled, d delivered,
# rev delivered revenue, vs/vn delivered value in cents and its count,
# ts/tn delivered minutes in tenths and its count.
MEASURES = f"""
    count(*) AS n,
    {count_if(CANCELLED)} AS c,
    {count_if(DELIVERED)} AS d,
    sum(CASE WHEN {DELIVERED} THEN order_value_inr END) AS rev,
    sum(CASE WHEN {DELIVERED} THEN order_value_inr * 100 END)::HUGEINT AS vs,
    count(CASE WHEN {DELIVERED} THEN order_value_inr END) AS vn,
    sum(CASE WHEN {DELIVERED} THEN delivery_time_min * 10 END)::HUGEINT AS ts,
    count(CASE WHEN {DELIVERED} THEN delivery_time_min END) AS tn
"""

RATE = rate("c", "n")
REVENUE = "coalesce(rev, 0)::DECIMAL(18,2)"
AVG_VALUE = mean("vs", "vn", 2, 2)
AVG_TIME = mean("ts", "tn", 1, 1)
MONTH = "strftime(order_date, '%Y-%m')"
HOUR = (
    "CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "THEN substr(order_time, 1, 2)::INTEGER END"
)


def growth(cur: str, prev: str) -> str:
    """100 * (cur - prev) / prev, 1 decimal, for money columns with 2 decimals."""
    return round_div(f"(({cur}) - ({prev})) * 100 * 100", f"({prev}) * 100", 1)
