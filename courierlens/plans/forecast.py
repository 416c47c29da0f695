"""Daily orders expected per city over the next four weeks, to plan rider capacity.

Single cities are too noisy for a model of their own.  So the days are modelled once for
all cities together: a level per weekday, a growth trend and the lift of festival days,
fitted to the logarithm of the daily total.  Each city then gets its recent share of
every day.  The orders are reduced to one row per city and day in one scan.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.operators.lookup import lookup_join

HORIZON_DAYS = 28
# Days that the model learns from, and days that a city's share is taken over.
FIT_DAYS = 182
SHARE_DAYS = 112
# How strongly growth is held back, in parts of the total weight; a short history then shows none.
TREND_PENALTY = 1e-4


def _features(days: np.ndarray, weekdays: np.ndarray, festival: np.ndarray) -> np.ndarray:
    """One column per weekday, the trend in hundreds of days, and the festival flag."""
    return np.column_stack([weekdays[:, None] == np.arange(7), days / 100, festival]).astype(float)


def fit_daily_totals(totals: list[tuple[int, int, float, float]]) -> np.ndarray:
    """Weights of the day features from rows of (day relative to the cutoff, weekday, orders, festival).

    Busy days count for more, as their logarithm is less noisy.
    """
    day, weekday, orders, festival = np.array(totals, dtype=float).reshape(-1, 4).T
    x = _features(day, weekday, festival)
    # Weekdays without orders in the history take the level of the others.
    level = np.average(np.log(orders), weights=orders)
    penalty = np.diag([1e-6] * 7 + [TREND_PENALTY * orders.sum(), 1e-6])
    weights = np.linalg.solve((x * orders[:, None]).T @ x + penalty, (x * orders[:, None]).T @ (np.log(orders) - level))
    weights[:7] += level
    return weights


def forecast_city_orders(orders: DataFrame, city_dim: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Expected order rows per city of the lookup and day, for the 28 days after ``cutoff``.

    Only orders up to the cutoff are learned from; by default it lies 28 days before the
    latest order date.  Cities without orders get 0.  At most one row per day of the
    history is collected to fit the model.
    """
    dated = orders.where(F.col("order_date").isNotNull())
    if cutoff is None:
        last = dated.agg(F.max("order_date")).first()[0]
        if last is None:
            raise ValueError("no dated orders to set the cutoff by")
        cutoff = last - timedelta(days=HORIZON_DAYS)
    known = dated.where(F.col("order_date").between(cutoff - timedelta(days=FIT_DAYS - 1), cutoff))
    counts = known.groupBy("city", "order_date").agg(
        F.count("*").alias("n"), F.count_if(F.col("festival") == "Yes").alias("festive")
    )
    cells = lookup_join(counts, city_dim.select("city"), "city", "left_semi").checkpoint()

    day = F.datediff("order_date", F.lit(cutoff))
    totals = cells.groupBy(day.alias("day"), F.weekday("order_date").alias("weekday")).agg(
        F.sum("n").alias("n"), (2 * F.sum("festive") > F.sum("n")).cast("int").alias("festival")
    )
    rows = [tuple(row) for row in totals.orderBy("day").collect()]
    ahead = np.arange(1, HORIZON_DAYS + 1)
    dates = [cutoff + timedelta(days=int(d)) for d in ahead]
    expected = np.zeros(HORIZON_DAYS)
    if rows:
        weekdays = np.array([d.weekday() for d in dates])
        expected = np.exp(_features(ahead, weekdays, np.zeros(HORIZON_DAYS)) @ fit_daily_totals(rows))

    recent = cells.where(day > -SHARE_DAYS)
    everywhere = recent.agg(F.sum("n")).first()[0] or 1
    shares = recent.groupBy("city").agg((F.sum("n") / F.lit(float(everywhere))).alias("share"))
    future = F.array(*(F.struct(F.lit(d).alias("order_date"), F.lit(float(n)).alias("total")) for d, n in zip(dates, expected)))
    days = lookup_join(city_dim.select("city"), shares, "city").select("city", "share", F.inline(future))
    return days.select("city", "order_date", (F.coalesce("share", F.lit(0.0)) * F.col("total")).alias("expected_orders")).orderBy(
        "city", "order_date"
    )
