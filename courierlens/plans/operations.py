"""Operational reports on dispatch and data corrections.

- ``stuck_orders_by_city``: delivered orders whose delivery time is far above
  any normal trip, per city and partner, to find dispatch failures.
- ``partner_hourly_load``: delivered orders per city and hour of day against
  the number of individual partners active in that hour, with the pooled
  fleet account shown apart, for shift planning.
- ``correction_impact_by_month``: how far each month's volume, cancellation
  rate and revenue move between the first loaded and the latest version of
  its orders, to size the effect of late corrections.

All three are aggregates over the order table with partial (map-side)
aggregation, so a hot city or the pooled account collapses inside each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.functions.columns import hour_of_day, month_key
from courierlens.functions.measures import COUNT_TYPE, MONEY_TYPE, rate_pct, rounded_ratio
from courierlens.operators.domains import filter_status
from courierlens.plans import sql as S
from courierlens.schema import CANCELLED, DELIVERED

# A delivered trip of this many minutes or more counts as stuck (normal trips end well below 100).
STUCK_MINUTES = 150

# The shared fleet account that many riders deliver under; it is not one person.
POOLED_PARTNER = "FLTRES00000DEL00"


# ---------------------------------------------------------------- stuck orders


def stuck_orders_by_city(orders: DataFrame, threshold_min: float = STUCK_MINUTES) -> DataFrame:
    """Partners with stuck deliveries, beside their city's stuck-order share.

    One row per (city, delivery_person_id) that has at least one delivered
    order of ``threshold_min`` minutes or more.  The city columns come from
    re-aggregating the (much smaller) partner table, which is checkpointed
    so that the orders are scanned once.
    """
    delivered = filter_status(orders, DELIVERED)
    stuck = F.col("delivery_time_min") >= F.lit(threshold_min)
    partners = delivered.groupBy("city", "delivery_person_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(stuck).alias("stuck_orders"),
        F.max(F.when(stuck, F.col("delivery_time_min"))).alias("longest"),
    ).checkpoint()
    cities = partners.groupBy("city").agg(
        F.sum("delivered_orders").alias("city_delivered"),
        F.sum("stuck_orders").alias("city_stuck"),
    )
    flagged = partners.where(F.col("stuck_orders") > 0)
    joined = flagged.join(
        cities.withColumnRenamed("city", "_city"),
        flagged["city"].eqNullSafe(F.col("_city")),
        "inner",
    )
    return joined.select(
        "city",
        "delivery_person_id",
        F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
        F.col("stuck_orders").cast("bigint").alias("stuck_orders"),
        rate_pct("stuck_orders", "delivered_orders").alias("stuck_pct"),
        F.col("longest").cast("double").alias("longest_delivery_min"),
        F.col("city_delivered").cast("bigint").alias("city_delivered_orders"),
        F.col("city_stuck").cast("bigint").alias("city_stuck_orders"),
        rate_pct("city_stuck", "city_delivered").alias("city_stuck_pct"),
    ).orderBy(
        F.col("stuck_orders").desc(),
        F.col("city").asc_nulls_last(),
        F.col("delivery_person_id").asc_nulls_last(),
    )


STUCK_ORDERS_BY_CITY_SQL = f"""
WITH p AS (
  SELECT city, delivery_person_id, count(*) AS d,
         {S.count_if(f"delivery_time_min >= {STUCK_MINUTES}")} AS s,
         max(CASE WHEN delivery_time_min >= {STUCK_MINUTES} THEN delivery_time_min END) AS longest
  FROM delivery_orders WHERE {S.DELIVERED} GROUP BY 1, 2),
c AS (SELECT city, sum(d) AS cd, sum(s) AS cs FROM p GROUP BY 1)
SELECT p.city, p.delivery_person_id, d::BIGINT AS delivered_orders, s::BIGINT AS stuck_orders,
       {S.rate("s", "d")} AS stuck_pct, longest::DOUBLE AS longest_delivery_min,
       cd::BIGINT AS city_delivered_orders, cs::BIGINT AS city_stuck_orders,
       {S.rate("cs", "cd")} AS city_stuck_pct
FROM p JOIN c ON p.city IS NOT DISTINCT FROM c.city
WHERE s > 0
ORDER BY stuck_orders DESC, p.city NULLS LAST, p.delivery_person_id NULLS LAST
"""


# ---------------------------------------------------------------- partner load


def partner_hourly_load(orders: DataFrame, pooled_partner: str = POOLED_PARTNER) -> DataFrame:
    """Delivered orders per (city, hour of day) against the partners active in that hour.

    ``pooled_orders`` are deliveries under the shared fleet account and
    ``unassigned_orders`` those with no partner id; neither counts as an
    active partner.  ``orders_per_partner`` divides the remaining deliveries
    by the number of distinct individual partners.

    Distinct partners are counted in two steps: a (city, hour, partner)
    aggregate, then a count of its rows per (city, hour), so no single task
    ever holds the set of one hour's partners.
    """
    delivered = filter_status(orders, DELIVERED)
    partner = F.col("delivery_person_id")
    per_partner = delivered.groupBy(
        "city", hour_of_day().alias("order_hour"), "delivery_person_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    individual = partner.isNotNull() & (partner != F.lit(pooled_partner))
    cells = per_partner.groupBy("city", "order_hour").agg(
        F.sum("n").alias("delivered_orders"),
        F.sum(F.when(partner == F.lit(pooled_partner), F.col("n")).otherwise(0)).alias("pooled"),
        F.sum(F.when(partner.isNull(), F.col("n")).otherwise(0)).alias("unassigned"),
        F.sum(F.when(individual, F.col("n")).otherwise(0)).alias("individual"),
        F.count_if(individual).alias("active_partners"),
    )
    return cells.select(
        "city",
        "order_hour",
        F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
        F.col("pooled").cast("bigint").alias("pooled_orders"),
        F.col("unassigned").cast("bigint").alias("unassigned_orders"),
        F.col("active_partners").cast("bigint").alias("active_partners"),
        rounded_ratio(
            F.col("individual").cast(COUNT_TYPE), F.col("active_partners").cast(COUNT_TYPE), 2
        ).alias("orders_per_partner"),
    ).orderBy(F.col("city").asc_nulls_last(), F.col("order_hour").asc_nulls_last())


PARTNER_HOURLY_LOAD_SQL = f"""
WITH x AS (
  SELECT city, {S.HOUR} AS order_hour, delivery_person_id AS p, count(*) AS n
  FROM delivery_orders WHERE {S.DELIVERED} GROUP BY 1, 2, 3),
c AS (
  SELECT city, order_hour, sum(n) AS d,
         sum(CASE WHEN p = '{POOLED_PARTNER}' THEN n ELSE 0 END) AS pooled,
         sum(CASE WHEN p IS NULL THEN n ELSE 0 END) AS unassigned,
         sum(CASE WHEN p <> '{POOLED_PARTNER}' THEN n ELSE 0 END) AS individual,
         count(CASE WHEN p <> '{POOLED_PARTNER}' THEN 1 END) AS active
  FROM x GROUP BY 1, 2)
SELECT city, order_hour, d::BIGINT AS delivered_orders, pooled::BIGINT AS pooled_orders,
       unassigned::BIGINT AS unassigned_orders, active::BIGINT AS active_partners,
       {S.round_div("individual", "active", 2)}::DOUBLE AS orders_per_partner
FROM c ORDER BY city NULLS LAST, order_hour NULLS LAST
"""


# ---------------------------------------------------------------- corrections


def _version_fields() -> list:
    return [
        F.col("loaded_at"),
        F.col("source_file"),
        F.col("order_status").alias("status"),
        F.col("order_value_inr").alias("value"),
        F.col("order_date").alias("date"),
    ]


def correction_impact_by_month(orders: DataFrame) -> DataFrame:
    """Per order month: volume, cancellation rate and revenue of first vs latest versions.

    For every order id the first loaded version is the least (loaded_at,
    source_file, status, value, date) tuple and the latest the greatest, so
    the choice is deterministic even among rows loaded together.  Each
    version counts in the month of its own order date.  ``changed_orders``
    counts, in the latest version's month, orders whose status, value or
    date differ between the two versions.

    One shuffle on order_id (exact repeats collapse map-side), then a tiny
    aggregate per month.
    """
    version = F.struct(*_version_fields())
    per_order = orders.groupBy("order_id").agg(
        F.min(version).alias("first"), F.max(version).alias("latest")
    )
    changed = (
        ~F.col("first.status").eqNullSafe(F.col("latest.status"))
        | ~F.col("first.value").eqNullSafe(F.col("latest.value"))
        | ~F.col("first.date").eqNullSafe(F.col("latest.date"))
    )

    def row(name: str, is_changed):
        return F.struct(
            F.lit(name).alias("version"),
            month_key(F.col(f"{name}.date")).alias("month"),
            F.col(f"{name}.status").alias("status"),
            F.col(f"{name}.value").alias("value"),
            is_changed.alias("changed"),
        )

    versions = per_order.select(F.inline(F.array(row("first", F.lit(False)), row("latest", changed))))
    is_first = F.col("version") == F.lit("first")
    is_latest = F.col("version") == F.lit("latest")
    delivered = F.col("status") == F.lit(DELIVERED)
    cancelled = F.col("status") == F.lit(CANCELLED)
    cells = versions.groupBy("month").agg(
        F.count_if(is_first).alias("n_first"),
        F.count_if(is_latest).alias("n_latest"),
        F.count_if(is_latest & F.col("changed")).alias("changed"),
        F.count_if(is_first & cancelled).alias("c_first"),
        F.count_if(is_latest & cancelled).alias("c_latest"),
        F.sum(F.when(is_first & delivered, F.col("value"))).alias("rev_first"),
        F.sum(F.when(is_latest & delivered, F.col("value"))).alias("rev_latest"),
    )

    def exact_rate(c: str, n: str):
        return F.round(F.try_divide(F.col(c).cast(COUNT_TYPE) * 100, F.col(n).cast(COUNT_TYPE)), 2)

    rev_first = F.coalesce(F.col("rev_first"), F.lit(0)).cast(MONEY_TYPE)
    rev_latest = F.coalesce(F.col("rev_latest"), F.lit(0)).cast(MONEY_TYPE)
    return cells.select(
        "month",
        F.col("n_first").cast("bigint").alias("orders_first"),
        F.col("n_latest").cast("bigint").alias("orders_latest"),
        F.col("changed").cast("bigint").alias("changed_orders"),
        F.col("c_first").cast("bigint").alias("cancelled_first"),
        F.col("c_latest").cast("bigint").alias("cancelled_latest"),
        exact_rate("c_first", "n_first").cast("double").alias("cancellation_rate_first_pct"),
        exact_rate("c_latest", "n_latest").cast("double").alias("cancellation_rate_latest_pct"),
        (exact_rate("c_latest", "n_latest") - exact_rate("c_first", "n_first"))
        .cast("double")
        .alias("rate_change_pts"),
        rev_first.alias("revenue_first_inr"),
        rev_latest.alias("revenue_latest_inr"),
        (rev_latest - rev_first).cast(MONEY_TYPE).alias("revenue_change_inr"),
    ).orderBy(F.col("month").asc_nulls_last())


_FIRST_ORDER = "loaded_at, source_file, order_status NULLS FIRST, order_value_inr NULLS FIRST, order_date NULLS FIRST"
_LATEST_ORDER = (
    "loaded_at DESC, source_file DESC, order_status DESC NULLS LAST, "
    "order_value_inr DESC NULLS LAST, order_date DESC NULLS LAST"
)

CORRECTION_IMPACT_BY_MONTH_SQL = f"""
WITH r AS (
  SELECT order_id, order_status AS st, order_value_inr AS val, order_date AS dt,
         row_number() OVER (PARTITION BY order_id ORDER BY {_FIRST_ORDER}) AS rf,
         row_number() OVER (PARTITION BY order_id ORDER BY {_LATEST_ORDER}) AS rl
  FROM delivery_orders),
f AS (SELECT * FROM r WHERE rf = 1),
l AS (SELECT * FROM r WHERE rl = 1),
v AS (
  SELECT 'first' AS version, strftime(dt, '%Y-%m') AS month, st, val, false AS changed FROM f
  UNION ALL
  SELECT 'latest', strftime(l.dt, '%Y-%m'), l.st, l.val,
         (f.st IS DISTINCT FROM l.st OR f.val IS DISTINCT FROM l.val OR f.dt IS DISTINCT FROM l.dt)
  FROM l JOIN f USING (order_id)),
c AS (
  SELECT month,
         count(CASE WHEN version = 'first' THEN 1 END) AS nf,
         count(CASE WHEN version = 'latest' THEN 1 END) AS nl,
         count(CASE WHEN version = 'latest' AND changed THEN 1 END) AS ch,
         count(CASE WHEN version = 'first' AND st = 'Cancelled' THEN 1 END) AS cf,
         count(CASE WHEN version = 'latest' AND st = 'Cancelled' THEN 1 END) AS cl,
         sum(CASE WHEN version = 'first' AND st = 'Delivered' THEN val END) AS rf,
         sum(CASE WHEN version = 'latest' AND st = 'Delivered' THEN val END) AS rl
  FROM v GROUP BY 1)
SELECT month, nf::BIGINT AS orders_first, nl::BIGINT AS orders_latest, ch::BIGINT AS changed_orders,
       cf::BIGINT AS cancelled_first, cl::BIGINT AS cancelled_latest,
       {S.rate("cf", "nf")} AS cancellation_rate_first_pct,
       {S.rate("cl", "nl")} AS cancellation_rate_latest_pct,
       ({S.round_div("100 * 100 * cl", "nl", 0)} - {S.round_div("100 * 100 * cf", "nf", 0)}) / 100 + 0.0
         AS rate_change_pts,
       coalesce(rf, 0)::DECIMAL(18,2) AS revenue_first_inr,
       coalesce(rl, 0)::DECIMAL(18,2) AS revenue_latest_inr,
       (coalesce(rl, 0) - coalesce(rf, 0))::DECIMAL(18,2) AS revenue_change_inr
FROM c ORDER BY month NULLS LAST
"""
