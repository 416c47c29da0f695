"""Delivery times to promise customers: late in one of ten deliveries, and no longer than that needs.

A linear model of distance, traffic, weather, stacked deliveries and festivals is fitted
to earlier deliveries.  What it misses them by gives the margin that nine in ten keep.
Spellings that differ in case or outer spaces count alike; missing values have their own
weights, so every order gets a quote.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.functions.columns import clip, is_delivered
from courierlens.operators.regression import cross_products
from courierlens.schema import TRAFFIC_LEVELS, WEATHER_CONDITIONS

HOLD_OUT_DAYS = 28
KEPT_SHARE = 0.9
LEAST_MINUTES = 1.0
# Orders stuck for hours say nothing about usual trips: longer times count as this quantile.
LONGEST_USUAL = 0.99
# Predicted minutes that share one margin, and the deliveries a band needs for its own.
BAND_MINUTES = 10
LEAST_BAND_ROWS = 1_000
QUANTILE_ACCURACY = 10_000


def _terms() -> dict[str, Column]:
    def levels(column: str, known: list[str]) -> dict[str, Column]:
        value = F.lower(F.trim(column))
        return {f"{column}={level}": F.coalesce(value == level.lower(), F.lit(False)).cast("int") for level in known}

    def number(column: str, most: int) -> dict[str, Column]:
        return {
            column: F.coalesce(clip(column, 0, most), F.lit(0)),
            f"no {column}": F.col(column).isNull().cast("int"),
        }

    return {
        "intercept": F.lit(1),
        **number("distance_km", 100),
        **number("multiple_deliveries", 10),
        **levels("road_traffic_density", TRAFFIC_LEVELS),
        **levels("weather_conditions", WEATHER_CONDITIONS),
        **levels("festival", ["Yes"]),
    }


def _predicted(weights: np.ndarray) -> Column:
    """The weighted sum of the terms, in their order."""
    return sum((F.lit(float(w)) * x.cast("double") for w, x in zip(weights, _terms().values())), F.lit(0.0))


def quote_delivery_times(orders: DataFrame, cutoff: date | None = None) -> DataFrame:
    """order_id, source_file, loaded_at and ``promised_min`` of every row dated after ``cutoff``.

    Only deliveries up to the cutoff are learned from; by default it lies 28 days before
    the latest order date.  What is collected is as large as the model, not the orders.
    """
    if cutoff is None:
        last = orders.agg(F.max("order_date")).first()[0]
        if last is None:
            raise ValueError("no dated orders to set the cutoff by")
        cutoff = last - timedelta(days=HOLD_OUT_DAYS)
    known = orders.where(
        (F.col("order_date") <= F.lit(cutoff)) & is_delivered() & F.col("delivery_time_min").isNotNull()
    ).withColumn("minutes", F.col("delivery_time_min").cast("double"))
    longest = known.agg(F.percentile_approx("minutes", LONGEST_USUAL, QUANTILE_ACCURACY)).first()[0]
    if longest is None:
        raise ValueError(f"no deliveries up to {cutoff} to learn from")

    xtx, xty, _ = cross_products(known, _terms(), F.least("minutes", F.lit(longest)))
    # Levels that never occur, or always, get no weight of their own from this small penalty.
    weights = np.linalg.solve(xtx + 1e-3 * np.eye(len(xtx)), xty)
    predicted = _predicted(weights)
    missed = known.select(F.floor(predicted / BAND_MINUTES).alias("band"), (F.col("minutes") - predicted).alias("missed"))
    margin = F.percentile_approx("missed", KEPT_SHARE, QUANTILE_ACCURACY)
    usual = missed.agg(margin).first()[0]
    # Predictions are bounded by the bounded terms, so there are few bands.
    own = missed.groupBy("band").agg(F.count("*").alias("n"), margin.alias("margin")).where(F.col("n") >= LEAST_BAND_ROWS)
    margins = {row["band"]: row["margin"] for row in own.collect()}
    added = F.lit(usual)
    if margins:
        by_band = F.create_map(*(F.lit(x) for pair in sorted(margins.items()) for x in pair))
        added = F.coalesce(F.try_element_at(by_band, F.floor(predicted / BAND_MINUTES)), added)
    return orders.where(F.col("order_date") > F.lit(cutoff)).select(
        "order_id", "source_file", "loaded_at", F.greatest(predicted + added, F.lit(LEAST_MINUTES)).alias("promised_min")
    )
