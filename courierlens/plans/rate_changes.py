"""Why the cancellation rate moved from one month to the next.

A month's rate can change because more orders fall into segments that are cancelled often
(mix), or because orders within a segment are cancelled more often (rate).  Both effects
are measured against the mean of the two months, so they add up to the change exactly,
with nothing left over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlens.functions.columns import is_cancelled, month_key
from courierlens.operators.lookup import lookup_join
from courierlens.plans import sql as S
from courierlens.plans.rca import SEGMENT_DIMENSIONS


def monthly_segments(orders: DataFrame, dims: list[str]) -> DataFrame:
    """Rows and cancelled rows per month, dimension and value, all dimensions in one scan."""
    dated = orders.where(F.col("order_date").isNotNull())
    stacked = dated.select(month_key().alias("month"), is_cancelled().cast("int").alias("cancelled"), *dims).unpivot(
        ["month", "cancelled"], dims, "dimension", "segment_value"
    )
    return stacked.groupBy("month", "dimension", "segment_value").agg(F.count("*").alias("n"), F.sum("cancelled").alias("c"))


def cancellation_rate_drivers(orders: DataFrame, dims: list[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Mix and rate effect, in percentage points, of every segment on each month's change in cancellation rate.

    A segment that one of the two months lacks has no share there and the other month's
    rate.  The orders are read once; months meet as rows of one more small aggregate.
    """
    cells = monthly_segments(orders, dims).checkpoint()
    totals = cells.where(F.col("dimension") == dims[0]).groupBy("month").agg(F.sum("n").alias("all_n"), F.sum("c").alias("all_c"))
    by_month = Window.orderBy("month")  # one row per calendar month
    months = totals.select("*", F.lag("month").over(by_month).alias("previous_month"), F.lead("month").over(by_month).alias("next_month"))
    own = lookup_join(cells, months, "month", "inner")
    share, rate = F.col("n") / F.col("all_n"), 100 * F.col("c") / F.col("n")
    figures = F.struct(share.alias("share"), rate.alias("rate"))
    both = own.select("month", "dimension", "segment_value", figures.alias("now"), F.lit(None).alias("before")).unionByName(
        own.select(F.col("next_month").alias("month"), "dimension", "segment_value", F.lit(None).alias("now"), figures.alias("before"))
    )
    pairs = both.groupBy("month", "dimension", "segment_value").agg(*(F.max(c).alias(c) for c in ("now", "before")))
    overall = 100 * F.col("all_c") / F.col("all_n")
    change = months.select("month", "previous_month", ((overall + F.lag(overall).over(by_month)) / 2).alias("overall"))
    compared = lookup_join(pairs, change.where("previous_month IS NOT NULL"), "month", "inner")

    def figure(month: str, name: str, missing: Column) -> Column:
        return F.coalesce(F.col(month)[name], missing)

    shares = [figure(m, "share", F.lit(0.0)) for m in ("now", "before")]
    rates = [figure("now", "rate", F.col("before.rate")), figure("before", "rate", F.col("now.rate"))]
    return compared.select(
        "month", "previous_month", "dimension", "segment_value",
        ((shares[0] - shares[1]) * ((rates[0] + rates[1]) / 2 - F.col("overall"))).alias("mix_effect"),
        ((rates[0] - rates[1]) * (shares[0] + shares[1]) / 2).alias("rate_effect"),
    ).orderBy("month", "dimension", "segment_value")


CANCELLATION_RATE_DRIVERS_SQL = f"""
WITH o AS (SELECT {S.MONTH} AS month, coalesce({S.CANCELLED}, false)::INT AS x, * FROM delivery_orders WHERE order_date IS NOT NULL),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous_month, count(*) AS n, 100.0 * sum(x) / count(*) AS r FROM o GROUP BY month),
c AS ({' UNION ALL '.join(f"SELECT month, '{d}' AS dimension, {d} AS v, count(*) AS n, 100.0 * sum(x) / count(*) AS r FROM o GROUP BY ALL" for d in SEGMENT_DIMENSIONS)}),
k AS (SELECT DISTINCT m.month, m.previous_month, c.dimension, c.v FROM m JOIN c ON c.month IN (m.month, m.previous_month) WHERE m.previous_month IS NOT NULL),
p AS (SELECT k.*, coalesce(a.n / ma.n, 0) AS s1, coalesce(b.n / mb.n, 0) AS s0, coalesce(a.r, b.r) AS r1, coalesce(b.r, a.r) AS r0, (ma.r + mb.r) / 2 AS r
  FROM k JOIN m ma ON ma.month = k.month JOIN m mb ON mb.month = k.previous_month
  LEFT JOIN c a ON a.month = k.month AND a.dimension = k.dimension AND a.v IS NOT DISTINCT FROM k.v
  LEFT JOIN c b ON b.month = k.previous_month AND b.dimension = k.dimension AND b.v IS NOT DISTINCT FROM k.v)
SELECT month, previous_month, dimension, v AS segment_value, (s1 - s0) * ((r1 + r0) / 2 - r) AS mix_effect,
       (r1 - r0) * (s1 + s0) / 2 AS rate_effect FROM p ORDER BY month, dimension, v NULLS FIRST
"""
