"""Headline KPIs, trends, city and partner performance.

Each report aggregates the order rows once (a partial aggregate per task,
one shuffle on the group key) and finishes rates, means, ranks and growth on
the aggregated rows.  Reports that the streaming refresh keeps current are
split into ``*_cells`` (additive) and ``finish_*`` (exact finishing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens.functions.columns import hour_of_day, is_delivered, month_key, week_start
from courierlens.functions.measures import (
    finish_order_measures,
    order_measures,
    rate_pct,
    revenue,
    rounded_mean,
)
from courierlens.operators.lookup import lookup_join
from courierlens.operators.topk import top_k_per_group
from courierlens.operators.windows import (
    competition_rank,
    dense_window_rank,
    period_change,
    running_share,
    share_of_total,
)
from courierlens.plans import sql as S
from courierlens.schema import DELIVERED

# ---------------------------------------------------------------- headline


def headline_cells(orders: DataFrame) -> DataFrame:
    return orders.agg(*order_measures())


def finish_headline(cells: DataFrame) -> DataFrame:
    m = finish_order_measures()
    counts = ["total_orders", "delivered_orders", "cancelled_orders"]
    present = F.coalesce(F.col("total_orders"), F.lit(0)) > 0
    return cells.select(
        *[F.coalesce(m[c], F.lit(0)).cast("bigint").alias(c) for c in counts],
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
        F.when(present, m["revenue_inr"]).alias("revenue_inr"),
        m["avg_order_value_inr"].alias("avg_order_value_inr"),
        m["avg_delivery_time_min"].alias("avg_delivery_time_min"),
    )


def headline_kpis(orders: DataFrame) -> DataFrame:
    """One row: volume, deliveries, cancellations, rate, revenue, order value, delivery time."""
    return finish_headline(headline_cells(orders))


HEADLINE_KPIS_SQL = f"""
WITH a AS (SELECT {S.MEASURES} FROM delivery_orders)
SELECT n::BIGINT AS total_orders, d::BIGINT AS delivered_orders, c::BIGINT AS cancelled_orders,
       {S.RATE} AS cancellation_rate_pct,
       CASE WHEN n > 0 THEN {S.REVENUE} END AS revenue_inr,
       {S.AVG_VALUE} AS avg_order_value_inr,
       {S.AVG_TIME} AS avg_delivery_time_min
FROM a
"""

# ---------------------------------------------------------------- kpi cards

# Position, label, headline column and dashboard card slot of each KPI row.
KPI_CARD_ROWS = [
    (1, "Total Orders", "total_orders", 1),
    (2, "Delivered Orders", "delivered_orders", None),
    (3, "Cancelled Orders", "cancelled_orders", None),
    (4, "Cancellation Rate", "cancellation_rate_pct", 3),
    (5, "Revenue (INR)", "revenue_inr", 2),
    (6, "Avg Order Value (INR)", "avg_order_value_inr", None),
    (7, "Avg Delivery Time (min)", "avg_delivery_time_min", 4),
]


def finish_kpi_cards(headline: DataFrame) -> DataFrame:
    """The one-row headline table as seven labelled rows."""
    rows = F.array(
        *[
            F.struct(
                F.lit(pos).cast("int").alias("position"),
                F.lit(label).alias("label"),
                F.col(col).cast("double").alias("value"),
                F.lit(slot).cast("int").alias("card_slot"),
            )
            for pos, label, col, slot in KPI_CARD_ROWS
        ]
    )
    return headline.select(F.inline(rows))


def kpi_cards(orders: DataFrame) -> DataFrame:
    """The headline figures as seven labelled rows, with the dashboard card slot of four."""
    return finish_kpi_cards(headline_kpis(orders))


# ---------------------------------------------------------------- monthly


def month_cells(orders: DataFrame) -> DataFrame:
    return orders.groupBy(month_key().alias("month")).agg(*order_measures())


def finish_monthly(cells: DataFrame) -> DataFrame:
    m = finish_order_measures()
    base = cells.select(
        "month",
        m["total_orders"].alias("total_orders"),
        m["cancelled_orders"].alias("cancelled_orders"),
        m["revenue_inr"].alias("revenue_inr"),
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
    )
    out = period_change(
        base, "month", "revenue_inr", "revenue_change_vs_prev_month", "revenue_growth_pct"
    )
    return out.orderBy(F.col("month").asc_nulls_last())


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Orders, cancellations, revenue and rate per month, with change from the previous month."""
    return finish_monthly(month_cells(orders))


MONTHLY_TREND_SQL = f"""
WITH m AS (SELECT {S.MONTH} AS month, {S.MEASURES} FROM delivery_orders GROUP BY 1),
l AS (SELECT *, {S.REVENUE} AS revenue,
             CASE WHEN month IS NOT NULL THEN
               lag({S.REVENUE}) OVER (PARTITION BY month IS NULL ORDER BY month) END AS prev
      FROM m)
SELECT month, n::BIGINT AS total_orders, c::BIGINT AS cancelled_orders, revenue AS revenue_inr,
       {S.RATE} AS cancellation_rate_pct,
       (revenue - prev)::DECIMAL(18,2) AS revenue_change_vs_prev_month,
       {S.growth('revenue', 'prev')} AS revenue_growth_pct
FROM l ORDER BY month NULLS LAST
"""

# ---------------------------------------------------------------- daily / weekly


def daily_trend(orders: DataFrame) -> DataFrame:
    """Orders, cancellations, rate and revenue per order date."""
    m = finish_order_measures()
    cells = orders.groupBy("order_date").agg(*order_measures())
    return cells.select(
        "order_date",
        m["total_orders"].alias("total_orders"),
        m["cancelled_orders"].alias("cancelled_orders"),
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
        m["revenue_inr"].alias("revenue_inr"),
    ).orderBy(F.col("order_date").asc_nulls_last())


DAILY_TREND_SQL = f"""
SELECT order_date, n::BIGINT AS total_orders, c::BIGINT AS cancelled_orders,
       {S.RATE} AS cancellation_rate_pct, {S.REVENUE} AS revenue_inr
FROM (SELECT order_date, {S.MEASURES} FROM delivery_orders GROUP BY 1)
ORDER BY order_date NULLS LAST
"""


def weekly_trend(orders: DataFrame) -> DataFrame:
    """Weekly (Monday-start) orders, cancellations, rate, revenue and revenue growth."""
    m = finish_order_measures()
    cells = orders.groupBy(week_start().alias("week_start")).agg(*order_measures())
    base = cells.select(
        "week_start",
        m["total_orders"].alias("total_orders"),
        m["cancelled_orders"].alias("cancelled_orders"),
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
        m["revenue_inr"].alias("revenue_inr"),
    )
    out = period_change(base, "week_start", "revenue_inr", growth_out="revenue_growth_pct")
    return out.orderBy(F.col("week_start").asc_nulls_last())


WEEKLY_TREND_SQL = f"""
WITH w AS (SELECT (order_date - ((dayofweek(order_date) + 6) % 7)::INTEGER) AS week_start,
                  {S.MEASURES} FROM delivery_orders GROUP BY 1),
l AS (SELECT *, {S.REVENUE} AS revenue,
             CASE WHEN week_start IS NOT NULL THEN
               lag({S.REVENUE}) OVER (PARTITION BY week_start IS NULL ORDER BY week_start) END AS prev
      FROM w)
SELECT week_start::DATE AS week_start, n::BIGINT AS total_orders, c::BIGINT AS cancelled_orders,
       {S.RATE} AS cancellation_rate_pct, revenue AS revenue_inr,
       {S.growth('revenue', 'prev')} AS revenue_growth_pct
FROM l ORDER BY week_start NULLS LAST
"""

# ---------------------------------------------------------------- cities


def city_cells(orders: DataFrame) -> DataFrame:
    return orders.groupBy("city").agg(*order_measures())


def finish_city_performance(cells: DataFrame, city_dim: DataFrame, how: str = "inner") -> DataFrame:
    m = finish_order_measures()
    joined = lookup_join(cells, city_dim.select("city", "region", "tier"), on="city", how=how)
    base = joined.select(
        "region",
        "city",
        F.col("tier").cast("smallint").alias("tier"),
        m["total_orders"].alias("total_orders"),
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
        m["revenue_inr"].alias("revenue_inr"),
    )
    ranked = dense_window_rank(base, "revenue_inr", "revenue_rank")
    return ranked.orderBy(F.col("revenue_inr").desc(), F.col("city").asc_nulls_last())


def city_performance(orders: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Volume, rate, revenue and revenue rank per city known to the lookup.

    The orders are aggregated per city before the join, so only one row per
    city value meets the lookup; unmatched cities drop out of the inner join.
    """
    return finish_city_performance(city_cells(orders), city_dim, "inner")


def city_performance_all_cities(orders: DataFrame, city_dim: DataFrame) -> DataFrame:
    """City performance over every city value, unknown cities kept with a NULL region."""
    return finish_city_performance(city_cells(orders), city_dim, "left")


def _city_performance_sql(join: str) -> str:
    return f"""
WITH a AS (SELECT city, {S.MEASURES} FROM delivery_orders GROUP BY city),
j AS (SELECT d.region, a.city, d.tier, a.* EXCLUDE (city) FROM a {join} JOIN city_dim d ON d.city = a.city)
SELECT region, city, tier::SMALLINT AS tier, n::BIGINT AS total_orders,
       {S.RATE} AS cancellation_rate_pct, {S.REVENUE} AS revenue_inr,
       rank() OVER (ORDER BY {S.REVENUE} DESC)::BIGINT AS revenue_rank
FROM j ORDER BY revenue_inr DESC, city NULLS LAST
"""


CITY_PERFORMANCE_SQL = _city_performance_sql("INNER")
CITY_PERFORMANCE_ALL_CITIES_SQL = _city_performance_sql("LEFT")


def city_month_scorecard(orders: DataFrame) -> DataFrame:
    """Monthly volume, cancellations, rate and revenue per city, with growth per city."""
    m = finish_order_measures()
    cells = orders.groupBy("city", month_key().alias("month")).agg(*order_measures())
    base = cells.select(
        "city",
        "month",
        m["total_orders"].alias("total_orders"),
        m["cancelled_orders"].alias("cancelled_orders"),
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
        m["revenue_inr"].alias("revenue_inr"),
    )
    out = period_change(
        base, "month", "revenue_inr", growth_out="revenue_growth_pct", partition_by=["city"]
    )
    return out.orderBy(F.col("city").asc_nulls_last(), F.col("month").asc_nulls_last())


CITY_MONTH_SCORECARD_SQL = f"""
WITH m AS (SELECT city, {S.MONTH} AS month, {S.MEASURES} FROM delivery_orders GROUP BY 1, 2),
l AS (SELECT *, {S.REVENUE} AS revenue,
             CASE WHEN month IS NOT NULL THEN
               lag({S.REVENUE}) OVER (PARTITION BY city, month IS NULL ORDER BY month) END AS prev
      FROM m)
SELECT city, month, n::BIGINT AS total_orders, c::BIGINT AS cancelled_orders,
       {S.RATE} AS cancellation_rate_pct, revenue AS revenue_inr,
       {S.growth('revenue', 'prev')} AS revenue_growth_pct
FROM l ORDER BY city NULLS LAST, month NULLS LAST
"""


def region_rollup(orders: DataFrame, city_dim: DataFrame) -> DataFrame:
    """City, region and overall volume, rate and revenue for cities in the lookup.

    Cities are aggregated first and joined to the lookup; regions and the
    total are sums of those few rows.  The overall row is a global aggregate,
    so it is present even when no order matches the lookup.
    """
    m = finish_order_measures()
    additive = ["total_orders", "cancelled_orders", "revenue_sum"]
    cities = lookup_join(city_cells(orders), city_dim.select("city", "region"), "city", "inner")
    cities = cities.select("region", "city", *additive)
    regions = cities.groupBy("region").agg(*[F.sum(c).alias(c) for c in additive])
    overall = cities.agg(*[F.sum(c).alias(c) for c in additive])
    levels = (
        cities.select(F.lit("city").alias("level"), "region", "city", *additive)
        .unionByName(regions.select(F.lit("region").alias("level"), "region", F.lit(None).cast("string").alias("city"), *additive))
        .unionByName(
            overall.select(
                F.lit("all").alias("level"),
                F.lit(None).cast("string").alias("region"),
                F.lit(None).cast("string").alias("city"),
                *additive,
            )
        )
    )
    order = F.array_position(F.array(F.lit("city"), F.lit("region"), F.lit("all")), F.col("level"))
    return levels.select(
        "level",
        "region",
        "city",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
        m["revenue_inr"].alias("revenue_inr"),
    ).orderBy(order, F.col("region").asc_nulls_last(), F.col("city").asc_nulls_last())


REGION_ROLLUP_SQL = f"""
WITH a AS (SELECT d.region, o.city, count(*) AS n, {S.count_if("o." + S.CANCELLED)} AS c,
                  sum(CASE WHEN o.{S.DELIVERED} THEN o.order_value_inr END) AS rev
           FROM delivery_orders o JOIN city_dim d ON d.city = o.city GROUP BY 1, 2),
l AS (SELECT 'city' AS level, region, city, n, c, rev FROM a
      UNION ALL SELECT 'region', region, NULL, sum(n), sum(c), sum(rev) FROM a GROUP BY region
      UNION ALL SELECT 'all', NULL, NULL, coalesce(sum(n), 0), coalesce(sum(c), 0), sum(rev) FROM a)
SELECT level, region, city, n::BIGINT AS total_orders, {S.RATE} AS cancellation_rate_pct,
       {S.REVENUE} AS revenue_inr
FROM l ORDER BY level, region NULLS LAST, city NULLS LAST
"""


def city_revenue_rank_by_month(orders: DataFrame) -> DataFrame:
    """Delivered revenue per (month, city) and the city's revenue rank within its month."""
    delivered = F.when(is_delivered(), F.col("order_value_inr"))
    cells = orders.groupBy(month_key().alias("month"), "city").agg(
        F.sum(delivered).alias("revenue_sum")
    )
    base = cells.select("month", "city", revenue().alias("revenue_inr"))
    ranked = dense_window_rank(base, "revenue_inr", "revenue_rank", partition_by=["month"])
    return ranked.orderBy(
        F.col("month").asc_nulls_last(), "revenue_rank", F.col("city").asc_nulls_last()
    )


CITY_REVENUE_RANK_BY_MONTH_SQL = f"""
WITH a AS (SELECT {S.MONTH} AS month, city,
                  sum(CASE WHEN {S.DELIVERED} THEN order_value_inr END) AS rev
           FROM delivery_orders GROUP BY 1, 2)
SELECT month, city, {S.REVENUE} AS revenue_inr,
       rank() OVER (PARTITION BY month ORDER BY {S.REVENUE} DESC)::BIGINT AS revenue_rank
FROM a ORDER BY month NULLS LAST, revenue_rank, city NULLS LAST
"""


def revenue_pareto_by_city(orders: DataFrame) -> DataFrame:
    """Cities by delivered revenue with share and tie-sharing cumulative share."""
    delivered = F.when(is_delivered(), F.col("order_value_inr"))
    cells = orders.groupBy("city").agg(F.sum(delivered).alias("revenue_sum"))
    base = cells.select("city", revenue().alias("revenue_inr"))
    out = running_share(base, "revenue_inr", "city", "peers", "share_pct", "cumulative_pct", 1)
    return out.orderBy(F.col("revenue_inr").desc(), F.col("city").asc_nulls_last())


REVENUE_PARETO_BY_CITY_SQL = f"""
WITH a AS (SELECT city, {S.REVENUE} AS r FROM
             (SELECT city, sum(CASE WHEN {S.DELIVERED} THEN order_value_inr END) AS rev
              FROM delivery_orders GROUP BY city)),
t AS (SELECT *, sum(r) OVER () AS total, sum(r) OVER (ORDER BY r DESC) AS cum FROM a)
SELECT city, r AS revenue_inr,
       {S.round_div('r * 100 * 100', 'total * 100', 1)} AS share_pct,
       {S.round_div('cum * 100 * 100', 'total * 100', 1)} AS cumulative_pct
FROM t ORDER BY r DESC, city NULLS LAST
"""


def order_counts_by_city_month(orders: DataFrame) -> DataFrame:
    """Row counts per (city, month)."""
    return (
        orders.groupBy("city", month_key().alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy(F.col("city").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


ORDER_COUNTS_BY_CITY_MONTH_SQL = f"""
SELECT city, {S.MONTH} AS month, count(*)::BIGINT AS total_orders
FROM delivery_orders GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

# ---------------------------------------------------------------- hours


def hour_cells(orders: DataFrame) -> DataFrame:
    return orders.groupBy(hour_of_day().alias("order_hour")).agg(*order_measures())


def finish_peak_hour(cells: DataFrame) -> DataFrame:
    m = finish_order_measures()
    return cells.select(
        F.col("order_hour").cast("bigint").alias("order_hour"),
        m["total_orders"].alias("total_orders"),
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
    ).orderBy(F.col("order_hour").asc_nulls_last())


def peak_hour_volume(orders: DataFrame) -> DataFrame:
    """Volume and cancellation rate per hour of day; invalid times form the NULL hour."""
    return finish_peak_hour(hour_cells(orders))


PEAK_HOUR_VOLUME_SQL = f"""
SELECT (hour)::BIGINT AS order_hour, n::BIGINT AS total_orders, {S.RATE} AS cancellation_rate_pct
FROM (SELECT {S.HOUR} AS hour, {S.MEASURES} FROM delivery_orders GROUP BY 1)
ORDER BY order_hour NULLS LAST
"""


def hourly_load_by_city(orders: DataFrame) -> DataFrame:
    """Volume and cancellation rate per (city, hour of day)."""
    m = finish_order_measures()
    cells = orders.groupBy("city", hour_of_day().alias("order_hour")).agg(*order_measures())
    return cells.select(
        "city",
        "order_hour",
        m["total_orders"].alias("total_orders"),
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
    ).orderBy(F.col("city").asc_nulls_last(), F.col("order_hour").asc_nulls_last())


HOURLY_LOAD_BY_CITY_SQL = f"""
SELECT city, hour AS order_hour, n::BIGINT AS total_orders, {S.RATE} AS cancellation_rate_pct
FROM (SELECT city, {S.HOUR} AS hour, {S.MEASURES} FROM delivery_orders GROUP BY 1, 2)
ORDER BY city NULLS LAST, order_hour NULLS LAST
"""

# ---------------------------------------------------------------- status


def status_summary(orders: DataFrame) -> DataFrame:
    """Row count and share of all rows per stored order_status value."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders"))
    out = share_of_total(counts, "total_orders", "share_pct", 2)
    return out.orderBy(F.col("total_orders").desc(), F.col("order_status").asc_nulls_last())


STATUS_SUMMARY_SQL = f"""
SELECT order_status, n::BIGINT AS total_orders, {S.rate('n', 'sum(n) OVER ()')} AS share_pct
FROM (SELECT order_status, count(*) AS n FROM delivery_orders GROUP BY 1)
ORDER BY total_orders DESC, order_status NULLS LAST
"""

# ---------------------------------------------------------------- partners


def partner_cells(orders: DataFrame) -> DataFrame:
    """Per-partner delivered count, rating, time and value sums over delivered rows."""
    delivered = orders.where(F.col("order_status") == F.lit(DELIVERED))
    return delivered.groupBy("delivery_person_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("delivery_person_rating").alias("rating_sum"),
        F.count("delivery_person_rating").alias("rating_count"),
        F.sum("delivery_time_min").alias("time_sum"),
        F.count("delivery_time_min").alias("time_count"),
        F.sum("order_value_inr").alias("value_sum"),
    )


def _finish_partner(cells: DataFrame) -> list:
    return [
        F.col("delivery_person_id"),
        rounded_mean("rating_sum", "rating_count", 2).alias("avg_rating"),
        F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
        rounded_mean("time_sum", "time_count", 1).alias("avg_delivery_time_min"),
        F.col("value_sum").cast("decimal(18,2)").alias("revenue_handled_inr"),
    ]


def partner_leaderboard(orders: DataFrame, min_orders: int = 15, k: int = 10) -> DataFrame:
    """Top k partners by delivered volume among those with at least ``min_orders``.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each task keeps
    its k best partners and only those reach the final merge.
    """
    cells = partner_cells(orders).where(F.col("delivered_orders") >= min_orders)
    return (
        cells.select(*_finish_partner(cells))
        .orderBy(F.col("delivered_orders").desc(), F.col("delivery_person_id").asc_nulls_last())
        .limit(k)
    )


_PARTNER_SQL = f"""
SELECT delivery_person_id,
       {S.mean('sum(delivery_person_rating * 10)', 'count(delivery_person_rating)', 1, 2)} AS avg_rating,
       count(*)::BIGINT AS delivered_orders,
       {S.mean('sum(delivery_time_min * 10)', 'count(delivery_time_min)', 1, 1)} AS avg_delivery_time_min,
       sum(order_value_inr)::DECIMAL(18,2) AS revenue_handled_inr
FROM delivery_orders WHERE {S.DELIVERED} GROUP BY delivery_person_id
"""

PARTNER_LEADERBOARD_SQL = f"""
SELECT * FROM ({_PARTNER_SQL}) WHERE delivered_orders >= 15
ORDER BY delivered_orders DESC, delivery_person_id ASC NULLS LAST LIMIT 10
"""


def partner_scorecard(orders: DataFrame) -> DataFrame:
    """Every partner's delivered volume, rating, time and revenue, with a volume rank.

    The rank comes from the distinct delivered counts, not one global window,
    so it scales with the number of partners.
    """
    cells = partner_cells(orders)
    base = cells.select(*_finish_partner(cells))
    ranked = competition_rank(base, "delivered_orders", "volume_rank")
    return ranked.select(
        "delivery_person_id",
        "delivered_orders",
        "avg_rating",
        "avg_delivery_time_min",
        "revenue_handled_inr",
        "volume_rank",
    ).orderBy("volume_rank", F.col("delivery_person_id").asc_nulls_last())


PARTNER_SCORECARD_SQL = f"""
SELECT delivery_person_id, delivered_orders, avg_rating, avg_delivery_time_min, revenue_handled_inr,
       rank() OVER (ORDER BY delivered_orders DESC)::BIGINT AS volume_rank
FROM ({_PARTNER_SQL}) ORDER BY volume_rank, delivery_person_id NULLS LAST
"""


def top_partners_per_city(orders: DataFrame, k: int = 3) -> DataFrame:
    """The k partners with most delivered orders in each city (ties by partner id)."""
    delivered = orders.where(
        (F.col("order_status") == F.lit(DELIVERED))
        & F.col("city").isNotNull()
        & F.col("delivery_person_id").isNotNull()
    )
    counts = delivered.groupBy("city", "delivery_person_id").agg(
        F.count(F.lit(1)).alias("delivered_orders")
    )
    top = top_k_per_group(
        counts,
        ["city"],
        [F.col("delivered_orders").desc(), F.col("delivery_person_id").asc()],
        k,
    )
    return top.select(
        "city", F.col("position").cast("int"), "delivery_person_id", "delivered_orders"
    ).orderBy("city", "position")


TOP_PARTNERS_PER_CITY_SQL = f"""
SELECT city, position::INTEGER AS position, delivery_person_id, delivered_orders FROM (
  SELECT city, delivery_person_id, count(*)::BIGINT AS delivered_orders,
         row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, delivery_person_id) AS position
  FROM delivery_orders
  WHERE {S.DELIVERED} AND city IS NOT NULL AND delivery_person_id IS NOT NULL
  GROUP BY city, delivery_person_id)
WHERE position <= 3 ORDER BY city, position
"""


KPI_CARDS_SQL = "WITH h AS (" + HEADLINE_KPIS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT {pos}::INTEGER AS position, '{label}' AS label, {col}::DOUBLE AS value, "
    f"{'NULL' if slot is None else slot}::INTEGER AS card_slot FROM h"
    for pos, label, col, slot in KPI_CARD_ROWS
) + "\nORDER BY position"
