"""Delivery partners whose orders are cancelled more often than the circumstances explain."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.functions.columns import is_cancelled
from courierlens.operators.windows import running_total

CIRCUMSTANCES = ["road_traffic_density", "weather_conditions", "festival", "multiple_deliveries"]
FALSE_DISCOVERY_RATE = 0.05


def _poisson_share(count: int, mean: float) -> float:
    """Chance of exactly ``count`` events, without the cancellation of huge logarithms."""
    if count == 0:
        return math.exp(-mean)
    if count < 16:
        return math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    # Stirling's series for the factorial; the rest depends on how far count and mean are apart.
    series = 1 / (12 * count) - 1 / (360 * count**3) + 1 / (1260 * count**5)
    apart = (count - mean) / mean
    return math.exp((count - mean) - count * math.log1p(apart) - series) / math.sqrt(2 * math.pi * count)


def poisson_tail(count: int, mean: float) -> float:
    """Chance of at least ``count`` events where ``mean`` are expected.

    Sums the tail away from the mean, whose terms shrink: a number of steps that grows
    with the square root of the count.
    """
    if count <= 0:
        return 1.0
    if mean <= 0:
        return 0.0
    above = count > mean
    at = count if above else count - 1
    term = total = _poisson_share(at, mean)
    while term > 1e-18 and at >= 0:
        if above:
            at += 1
            term *= mean / at
        else:
            term *= at / mean
            at -= 1
        total += term
    return min(total, 1.0) if above else max(1.0 - total, 0.0)


def _tails(counts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for observed, expected in counts:
        yield pd.Series(np.fromiter(map(poisson_tail, observed.tolist(), expected.tolist()), float, len(observed)))


def partner_cancellation_outliers(orders: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Every partner's cancellations beside the expected ones, and whether they stand out.

    An order's risk is the cancellation rate of all orders in the same traffic, weather,
    festival and number of stacked deliveries.  ``is_outlier`` follows Benjamini and
    Hochberg: of the partners marked, at most the given share is expected to be there by
    chance.  Orders without a partner are left out.
    """
    cells = (
        orders.where("delivery_person_id <> ''").groupBy("delivery_person_id", *CIRCUMSTANCES)
        .agg(F.count("*").alias("n"), F.count_if(is_cancelled()).alias("k")).checkpoint()
    )
    risks = cells.groupBy(*(F.col(c).alias(f"same_{c}") for c in CIRCUMSTANCES)).agg((F.sum("k") / F.sum("n")).alias("risk"))
    same = [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in CIRCUMSTANCES]
    tail = F.pandas_udf(_tails, "double")
    partners = (
        cells.join(risks, same).groupBy("delivery_person_id")
        .agg(
            F.sum("n").alias("total_orders"), F.sum("k").alias("cancelled_orders"),
            F.sum(F.col("n") * F.col("risk")).alias("expected_cancelled"),
        )
        .withColumn("p_value", tail("cancelled_orders", "expected_cancelled")).checkpoint()
    )
    # Only values up to the rate itself can pass, and no greater one changes their places.
    low = partners.where(F.col("p_value") <= false_discovery_rate).select("delivery_person_id", "p_value")
    placed = running_total(low, F.lit(1), [F.col("p_value"), F.col("delivery_person_id")], "place")
    allowed = F.lit(false_discovery_rate) * F.col("place") / F.lit(partners.count())
    last = placed.where(F.col("p_value") <= allowed).agg(F.max("p_value")).first()[0]
    return partners.withColumn("is_outlier", F.col("p_value") <= F.lit(-1.0 if last is None else last))
