"""Distributions: delivery-time quantiles per city and distinct active partners.

Exact quantiles come from a per-city histogram of stored values: delivery
times are decimals with one digit, so a city's histogram holds at most a few
thousand distinct values however many orders it has, and a running count
over it finds each quantile without sorting the orders.  The approximate
forms use Spark's mergeable sketches (quantile summaries, HyperLogLog++).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens.functions.columns import month_key
from courierlens.plans import sql as S
from courierlens.schema import DELIVERED


def _delivered_times(orders: DataFrame) -> DataFrame:
    return orders.where(
        (F.col("order_status") == F.lit(DELIVERED)) & F.col("delivery_time_min").isNotNull()
    ).select("city", "delivery_time_min")


def exact_delivery_time_quantiles(orders: DataFrame, quantiles=(0.5, 0.9)) -> DataFrame:
    """Per city: n and, for each q, the least stored value with at least ceil(q*n) values at or below it."""
    hist = _delivered_times(orders).groupBy("city", "delivery_time_min").agg(
        F.count(F.lit(1)).alias("_k")
    )
    running = Window.partitionBy("city").orderBy("delivery_time_min").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = hist.withColumn("_cum", F.sum("_k").over(running)).withColumn(
        "_n", F.sum("_k").over(Window.partitionBy("city"))
    )
    picks = []
    for q in quantiles:
        need = F.ceil(F.lit(Decimal(str(q))) * F.col("_n"))
        name = f"p{int(round(q * 100))}_min"
        picks.append(F.min(F.when(F.col("_cum") >= need, F.col("delivery_time_min"))).alias(name))
    return (
        hist.groupBy("city")
        .agg(F.max("_n").cast("bigint").alias("n"), *picks)
        .orderBy(F.col("city").asc_nulls_last())
    )


EXACT_DELIVERY_TIME_QUANTILES_SQL = f"""
WITH h AS (SELECT city, delivery_time_min AS v, count(*) AS k FROM delivery_orders
           WHERE {S.DELIVERED} AND delivery_time_min IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, sum(k) OVER (PARTITION BY city ORDER BY v) AS cum, sum(k) OVER (PARTITION BY city) AS n FROM h)
SELECT city, max(n)::BIGINT AS n,
       min(CASE WHEN cum * 2 >= n THEN v END) AS p50_min,
       min(CASE WHEN cum * 10 >= n * 9 THEN v END) AS p90_min
FROM c GROUP BY city ORDER BY city NULLS LAST
"""


def approx_delivery_time_quantiles(
    orders: DataFrame, quantiles=(0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Per city: exact n and approximate quantiles (rank error about n / accuracy)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = _delivered_times(orders).groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delivery_time_min", qs, accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}_min" for q in quantiles]
    return agg.select(
        "city",
        F.col("n").cast("bigint"),
        *[F.col("_q")[i].cast("decimal(5,1)").alias(n) for i, n in enumerate(names)],
    ).orderBy(F.col("city").asc_nulls_last())


def approx_distinct_partners_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL partner ids per order month (HyperLogLog++)."""
    return (
        orders.groupBy(month_key().alias("month"))
        .agg(F.approx_count_distinct("delivery_person_id", rsd).cast("bigint").alias("partners"))
        .orderBy(F.col("month").asc_nulls_last())
    )
