"""Root-cause breakdowns of cancellations and delivery delays.

All breakdowns group raw rows once on low-cardinality keys (traffic, weather,
festival flag, reason, city), so the partial aggregate before the shuffle
absorbs hot keys.  Several one-column groupings are stacked with ``unpivot``
and aggregated in a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens.functions.columns import empty_to_null
from courierlens.functions.measures import (
    COUNT_TYPE,
    finish_order_measures,
    order_measures,
    rate_pct,
    rounded_mean,
)
from courierlens.operators.domains import complete_domain, domain_position, filter_status, min_support
from courierlens.operators.lookup import lookup_join
from courierlens.operators.windows import running_share
from courierlens.plans import sql as S
from courierlens.schema import CANCELLED, DELIVERED, FESTIVAL_VALUES, TRAFFIC_LEVELS


def _rate_table(orders: DataFrame, keys: list[str], with_cancelled: bool) -> DataFrame:
    m = finish_order_measures()
    cells = orders.groupBy(*keys).agg(*order_measures())
    out = [*keys, m["total_orders"].alias("total_orders")]
    if with_cancelled:
        out.append(m["cancelled_orders"].alias("cancelled_orders"))
    out.append(m["cancellation_rate_pct"].alias("cancellation_rate_pct"))
    return cells.select(*out)


def cancellation_by_traffic(orders: DataFrame) -> DataFrame:
    """Volume, cancellations and rate per stored traffic level."""
    out = _rate_table(orders, ["road_traffic_density"], True)
    return out.orderBy(
        F.col("cancellation_rate_pct").desc_nulls_last(),
        F.col("road_traffic_density").asc_nulls_last(),
    )


CANCELLATION_BY_TRAFFIC_SQL = f"""
SELECT road_traffic_density, n::BIGINT AS total_orders, c::BIGINT AS cancelled_orders,
       {S.RATE} AS cancellation_rate_pct
FROM (SELECT road_traffic_density, {S.MEASURES} FROM delivery_orders GROUP BY 1)
ORDER BY cancellation_rate_pct DESC NULLS LAST, road_traffic_density NULLS LAST
"""


def cancellation_by_weather(orders: DataFrame) -> DataFrame:
    """Volume and rate per stored weather condition."""
    out = _rate_table(orders, ["weather_conditions"], False)
    return out.orderBy(
        F.col("cancellation_rate_pct").desc_nulls_last(),
        F.col("weather_conditions").asc_nulls_last(),
    )


CANCELLATION_BY_WEATHER_SQL = f"""
SELECT weather_conditions, n::BIGINT AS total_orders, {S.RATE} AS cancellation_rate_pct
FROM (SELECT weather_conditions, {S.MEASURES} FROM delivery_orders GROUP BY 1)
ORDER BY cancellation_rate_pct DESC NULLS LAST, weather_conditions NULLS LAST
"""


def city_rca(orders: DataFrame) -> DataFrame:
    """Cancellation rate beside mean delivery time for every stored city value."""
    m = finish_order_measures()
    cells = orders.groupBy("city").agg(*order_measures())
    return cells.select(
        "city",
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
        m["avg_delivery_time_min"].alias("avg_delivery_time_min"),
    ).orderBy(F.col("cancellation_rate_pct").desc_nulls_last(), F.col("city").asc_nulls_last())


CITY_RCA_SQL = f"""
SELECT city, {S.RATE} AS cancellation_rate_pct, {S.AVG_TIME} AS avg_delivery_time_min
FROM (SELECT city, {S.MEASURES} FROM delivery_orders GROUP BY 1)
ORDER BY cancellation_rate_pct DESC NULLS LAST, city NULLS LAST
"""

# ---------------------------------------------------------------- festival


def _per_active_day(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Volume, active days and rate per key.

    Two partial aggregates instead of a distinct count: first per (key, date),
    then per key, where the number of non-NULL dates is the active-day count.
    """
    daily = orders.groupBy(*keys, "order_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_status") == F.lit(CANCELLED)).alias("c"),
    )
    per_key = daily.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("c").alias("c"), F.count("order_date").alias("days")
    )
    return finish_per_active_day(per_key, keys)


def finish_per_active_day(per_key: DataFrame, keys: list[str]) -> DataFrame:
    """The report columns from orders (n), cancellations (c) and active days per key."""
    per_day = F.round(
        F.try_divide(F.col("n").cast(COUNT_TYPE), F.col("days").cast(COUNT_TYPE)), 1
    ).cast("double")
    return per_key.select(
        *keys,
        F.col("n").cast("bigint").alias("total_orders"),
        F.when(F.col("festival").isNotNull(), per_day).alias("avg_orders_per_day"),
        rate_pct("c", "n").alias("cancellation_rate_pct"),
    )


def festival_effect(orders: DataFrame) -> DataFrame:
    """Festival against normal days: volume, orders per active day, cancellation rate."""
    return _per_active_day(orders, ["festival"]).orderBy(F.col("festival").asc_nulls_last())


def festival_city_effect(orders: DataFrame) -> DataFrame:
    """Festival against normal days per city."""
    return _per_active_day(orders, ["city", "festival"]).orderBy(
        F.col("city").asc_nulls_last(), F.col("festival").asc_nulls_last()
    )


def _per_day_sql(keys: str) -> str:
    return f"""
SELECT {keys}, count(*)::BIGINT AS total_orders,
       CASE WHEN festival IS NOT NULL THEN {S.round_div('count(*)', 'count(DISTINCT order_date)', 1)} END
         AS avg_orders_per_day,
       {S.rate(S.count_if(S.CANCELLED), 'count(*)')} AS cancellation_rate_pct
FROM delivery_orders GROUP BY {keys} ORDER BY {keys.replace(',', ' NULLS LAST,')} NULLS LAST
"""


FESTIVAL_EFFECT_SQL = _per_day_sql("festival")
FESTIVAL_CITY_EFFECT_SQL = _per_day_sql("city, festival")

# ---------------------------------------------------------------- reasons


def cancelled_reasons(orders: DataFrame) -> DataFrame:
    """Reason counts among cancelled rows, empty text read as NULL."""
    cancelled = filter_status(orders, CANCELLED)
    return cancelled.groupBy(empty_to_null("cancellation_reason").alias("cancellation_reason")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def finish_reasons(counts: DataFrame, cumulative: str = "peers") -> DataFrame:
    out = running_share(
        counts,
        "occurrences",
        "cancellation_reason",
        cumulative,
        "pct_of_cancellations",
        "cumulative_pct",
        1,
    )
    return out.select(
        "cancellation_reason",
        F.col("occurrences").cast("bigint"),
        "pct_of_cancellations",
        "cumulative_pct",
    ).orderBy(F.col("occurrences").desc(), F.col("cancellation_reason").asc_nulls_last())


def cancellation_reasons(orders: DataFrame, cumulative: str = "peers") -> DataFrame:
    """Pareto of cancellation reasons.

    ``cumulative`` is ``peers`` (tied counts share a value), ``rows``
    (row-by-row running share) or ``rounded`` (running sum of rounded shares).
    """
    return finish_reasons(cancelled_reasons(orders), cumulative)


def _reasons_sql(cum: str, tenths: bool) -> str:
    cumulative = "cum / 10" if tenths else S.round_div("cum * 100", "total", 1)
    return f"""
WITH r AS (SELECT nullif(cancellation_reason, '') AS cancellation_reason, count(*) AS occ
           FROM delivery_orders WHERE {S.CANCELLED} GROUP BY 1),
t AS (SELECT *, sum(occ) OVER () AS total,
             {S.round_div('occ * 1000', 'sum(occ) OVER ()', 0)} AS pct10 FROM r),
w AS (SELECT *, {cum} AS cum FROM t)
SELECT cancellation_reason, occ::BIGINT AS occurrences,
       {S.round_div('occ * 100', 'total', 1)} AS pct_of_cancellations,
       {cumulative} AS cumulative_pct
FROM w ORDER BY occ DESC, cancellation_reason NULLS LAST
"""


_IN_ORDER = "ORDER BY occ DESC, cancellation_reason ASC NULLS LAST ROWS UNBOUNDED PRECEDING"
CANCELLATION_REASONS_SQL = _reasons_sql("sum(occ) OVER (ORDER BY occ DESC)", False)
CANCELLATION_REASONS_ROWS_SQL = _reasons_sql(f"sum(occ) OVER ({_IN_ORDER})", False)
CANCELLATION_REASONS_ROUNDED_SQL = _reasons_sql(f"sum(pct10) OVER ({_IN_ORDER})", True)


def reason_by_traffic(orders: DataFrame) -> DataFrame:
    """Reason mix within each traffic level: count and share of the level's cancellations.

    Free-text reasons grow with the orders, so a level's total is summed apart and joined back.
    """
    cancelled = filter_status(orders, CANCELLED)
    counts = cancelled.groupBy(
        "road_traffic_density",
        empty_to_null("cancellation_reason").alias("cancellation_reason"),
    ).agg(F.count(F.lit(1)).alias("occurrences")).checkpoint()
    levels = counts.groupBy(F.col("road_traffic_density").alias("_level")).agg(F.sum("occurrences").alias("_all"))
    same = F.col("road_traffic_density").eqNullSafe(F.col("_level"))
    return lookup_join(counts, levels, [same], "inner").select(
        "road_traffic_density",
        "cancellation_reason",
        "occurrences",
        rate_pct("occurrences", "_all", 1).alias("pct_of_level"),
    ).orderBy(
        F.col("road_traffic_density").asc_nulls_last(),
        F.col("occurrences").desc(),
        F.col("cancellation_reason").asc_nulls_last(),
    )


REASON_BY_TRAFFIC_SQL = f"""
SELECT road_traffic_density, cancellation_reason, occ::BIGINT AS occurrences,
       {S.rate('occ', 'sum(occ) OVER (PARTITION BY road_traffic_density)', 1)} AS pct_of_level
FROM (SELECT road_traffic_density, nullif(cancellation_reason, '') AS cancellation_reason, count(*) AS occ
      FROM delivery_orders WHERE {S.CANCELLED} GROUP BY 1, 2)
ORDER BY road_traffic_density NULLS LAST, occurrences DESC, cancellation_reason NULLS LAST
"""

# ---------------------------------------------------------------- heatmap


def traffic_weather_heatmap(orders: DataFrame, min_orders: int = 20, k: int = 15) -> DataFrame:
    """The k worst traffic x weather cells by rounded rate among cells with enough orders."""
    cells = _rate_table(orders, ["road_traffic_density", "weather_conditions"], False)
    return (
        min_support(cells, "total_orders", min_orders)
        .orderBy(
            F.col("cancellation_rate_pct").desc_nulls_last(),
            F.col("road_traffic_density").asc_nulls_last(),
            F.col("weather_conditions").asc_nulls_last(),
        )
        .limit(k)
    )


TRAFFIC_WEATHER_HEATMAP_SQL = f"""
SELECT road_traffic_density, weather_conditions, n::BIGINT AS total_orders, {S.RATE} AS cancellation_rate_pct
FROM (SELECT road_traffic_density, weather_conditions, {S.MEASURES} FROM delivery_orders GROUP BY 1, 2)
WHERE n >= 20
ORDER BY cancellation_rate_pct DESC NULLS LAST, road_traffic_density NULLS LAST, weather_conditions NULLS LAST
LIMIT 15
"""

# ---------------------------------------------------------------- delays


def delay_cells(orders: DataFrame, keys: list[str]) -> DataFrame:
    delivered = filter_status(orders, DELIVERED)
    return delivered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("delivery_time_min").alias("time_sum"),
        F.count("delivery_time_min").alias("time_count"),
    )


def finish_delay(cells: DataFrame, keys: list[str], rank_on: str = "exact", partition_by=()) -> DataFrame:
    if rank_on not in ("exact", "rounded"):
        raise ValueError(f"unknown rank mode: {rank_on}")
    exact = F.try_divide(F.col("time_sum"), F.col("time_count").cast(COUNT_TYPE))
    rounded = F.round(exact, 1)
    measure = exact if rank_on == "exact" else rounded
    w = Window.partitionBy(*partition_by).orderBy(measure.desc_nulls_last())
    out = cells.select(
        *keys,
        F.col("delivered_orders").cast("bigint"),
        rounded.cast("double").alias("avg_delivery_time_min"),
        F.rank().over(w).cast("bigint").alias("delay_rank"),
    )
    return out.orderBy(
        *[F.col(p).asc_nulls_last() for p in partition_by],
        F.col("delay_rank"),
        *[F.col(k).asc_nulls_last() for k in keys],
    )


DELAY_KEYS = ["road_traffic_density", "multiple_deliveries"]


def delay_drivers(orders: DataFrame, rank_on: str = "exact") -> DataFrame:
    """Delivered count, mean time and slowest-first rank per traffic x stacked deliveries.

    ``rank_on`` is ``exact`` (unrounded mean) or ``rounded`` (1-decimal mean).
    """
    return finish_delay(delay_cells(orders, DELAY_KEYS), DELAY_KEYS, rank_on)


def delay_drivers_by_city(orders: DataFrame) -> DataFrame:
    """Delay drivers ranked separately within each city."""
    keys = ["city", *DELAY_KEYS]
    return finish_delay(delay_cells(orders, keys), keys, "exact", partition_by=["city"])


def _delay_sql(keys: str, rank_expr: str, part: str = "") -> str:
    mean_expr = S.mean("ts", "tn", 1, 1)
    return f"""
WITH a AS (SELECT {keys}, count(*) AS d, sum(delivery_time_min * 10)::HUGEINT AS ts,
                  count(delivery_time_min) AS tn
           FROM delivery_orders WHERE {S.DELIVERED} GROUP BY ALL)
SELECT {keys}, d::BIGINT AS delivered_orders, {mean_expr} AS avg_delivery_time_min,
       rank() OVER ({part} ORDER BY {rank_expr} DESC NULLS LAST)::BIGINT AS delay_rank
FROM a ORDER BY {'city NULLS LAST, ' if part else ''}delay_rank, road_traffic_density NULLS LAST,
       multiple_deliveries NULLS LAST
"""


# exact mean compared as a fraction ts / tn: rank by ts::DOUBLE / tn is exact enough
# for distinct small fractions, and equal fractions stay equal.
DELAY_DRIVERS_SQL = _delay_sql(
    "road_traffic_density, multiple_deliveries", "(ts::DOUBLE / tn)"
)
DELAY_DRIVERS_ROUNDED_SQL = _delay_sql(
    "road_traffic_density, multiple_deliveries", S.mean("ts", "tn", 1, 1)
)
DELAY_DRIVERS_BY_CITY_SQL = _delay_sql(
    "city, road_traffic_density, multiple_deliveries", "(ts::DOUBLE / tn)", "PARTITION BY city"
)


def finish_complete_delay_domain(cells: DataFrame, levels: list[str] = TRAFFIC_LEVELS) -> DataFrame:
    """Delivered orders and mean time over the declared levels x the observed stacking values.

    ``cells`` name every stacking value that occurs, delivered or not.  One aggregate per
    stacking value fills all levels side by side, so empty ones report 0 and NULL.
    """
    types = dict(cells.dtypes)

    def total(measure: str, level: str):
        at_level = F.col("road_traffic_density") == F.lit(level)
        return F.sum(F.when(at_level, F.col(measure))).cast(types[measure]).alias(measure)

    per_level = [
        F.struct(
            F.lit(i).alias("_pos"),
            F.lit(level).alias("road_traffic_density"),
            *[total(m, level) for m in ("delivered_orders", "time_sum", "time_count")],
        ).alias(f"_{i}")
        for i, level in enumerate(levels)
    ]
    wide = cells.where(F.col("multiple_deliveries").isNotNull()).groupBy("multiple_deliveries").agg(*per_level)
    rows = wide.select("multiple_deliveries", F.inline(F.array(*[f"_{i}" for i in range(len(levels))])))
    return rows.select(
        "road_traffic_density",
        "multiple_deliveries",
        F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
        rounded_mean("time_sum", "time_count", 1).alias("avg_delivery_time_min"),
        "_pos",
    ).orderBy("_pos", "multiple_deliveries").drop("_pos")


def complete_delay_domain(orders: DataFrame, levels: list[str] = TRAFFIC_LEVELS) -> DataFrame:
    """Delivered count and mean time for every declared traffic level x observed stacking, from one scan."""
    return finish_complete_delay_domain(orders.groupBy(*DELAY_KEYS).agg(*order_measures()), levels)


COMPLETE_DELAY_DOMAIN_SQL = f"""
WITH lv AS (SELECT * FROM (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High'), (4, 'Jam')) t(pos, road_traffic_density)),
md AS (SELECT DISTINCT multiple_deliveries FROM delivery_orders WHERE multiple_deliveries IS NOT NULL),
a AS (SELECT road_traffic_density, multiple_deliveries, count(*) AS d,
             sum(delivery_time_min * 10)::HUGEINT AS ts, count(delivery_time_min) AS tn
      FROM delivery_orders WHERE {S.DELIVERED} GROUP BY ALL)
SELECT lv.road_traffic_density, md.multiple_deliveries, coalesce(a.d, 0)::BIGINT AS delivered_orders,
       {S.mean('a.ts', 'a.tn', 1, 1)} AS avg_delivery_time_min
FROM lv CROSS JOIN md
LEFT JOIN a ON a.road_traffic_density = lv.road_traffic_density AND a.multiple_deliveries = md.multiple_deliveries
ORDER BY lv.pos, md.multiple_deliveries
"""

# ---------------------------------------------------------------- segments

SEGMENT_DIMENSIONS = ["road_traffic_density", "weather_conditions", "festival", "city"]


def segment_cells(orders: DataFrame, dims: list[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Additive measures per (dimension, value), all dimensions in one scan."""
    stacked = orders.select(
        *dims,
        "order_status",
        "order_value_inr",
        "delivery_time_min",
    ).unpivot(
        ["order_status", "order_value_inr", "delivery_time_min"],
        dims,
        "dimension",
        "segment_value",
    )
    return stacked.groupBy("dimension", "segment_value").agg(*order_measures())


def finish_segments(cells: DataFrame, dims: list[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    m = finish_order_measures()
    block = domain_position("dimension", dims)
    return cells.select(
        "dimension",
        "segment_value",
        m["total_orders"].alias("total_orders"),
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
    ).orderBy(
        block,
        F.col("cancellation_rate_pct").desc_nulls_last(),
        F.col("segment_value").asc_nulls_last(),
    )


def rca_cancellations_by_segment(orders: DataFrame, dims: list[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Volume and cancellation rate per value of each dimension, stacked in one table."""
    return finish_segments(segment_cells(orders, dims), dims)


RCA_CANCELLATIONS_BY_SEGMENT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dimension, {d} AS segment_value, count(*)::BIGINT AS total_orders,
       {S.rate(S.count_if(S.CANCELLED), 'count(*)')} AS cancellation_rate_pct
FROM delivery_orders GROUP BY {d}"""
    for d in SEGMENT_DIMENSIONS
)


# The listed values of each block, in order; None lists every stored value in code-point order.
BLOCK_DOMAINS = {
    "road_traffic_density": TRAFFIC_LEVELS,
    "weather_conditions": None,
    "festival": FESTIVAL_VALUES,
}


def finish_segment_blocks(cells: DataFrame, domains: dict[str, list[str] | None] = BLOCK_DOMAINS) -> DataFrame:
    """Segment cells (dimension, segment_value, total and cancelled orders) over the listed values."""
    listed = cells.sparkSession.createDataFrame(
        [(d, v) for d, values in domains.items() for v in values or []],
        "dimension string, segment_value string",
    )
    stored = cells.where(F.col("segment_value").isNotNull())
    rows = complete_domain(listed, stored, ["dimension", "segment_value"], ["total_orders", "cancelled_orders"])
    by_value = F.row_number().over(Window.partitionBy("dimension").orderBy("segment_value"))
    places = [
        F.when(F.col("dimension") == d, by_value if values is None else domain_position("segment_value", values))
        for d, values in domains.items()
    ]
    return (
        rows.withColumn("position", F.coalesce(*places).cast("int"))
        .where(F.col("position") > 0)
        .select(
            "dimension",
            "position",
            "segment_value",
            F.col("total_orders").cast("bigint").alias("total_orders"),
            F.col("cancelled_orders").cast("bigint").alias("cancelled_orders"),
            rate_pct("cancelled_orders", "total_orders").alias("cancellation_rate_pct"),
        )
        .orderBy(domain_position("dimension", list(domains)), "position")
    )


def rca_segment_blocks(orders: DataFrame, domains: dict[str, list[str] | None] = BLOCK_DOMAINS) -> DataFrame:
    """Cancellation figures over listed values, by default of traffic, weather and festival.

    Traffic lists Low, Medium, High, Jam; weather every stored non-NULL value
    in code-point order; festival Yes, No.  Unseen listed values get zero
    counts and a NULL rate; values outside the lists are left out.
    """
    return finish_segment_blocks(segment_cells(orders, list(domains)), domains)


RCA_SEGMENT_BLOCKS_SQL = f"""
WITH dom AS (
  SELECT 1 AS block, 'road_traffic_density' AS dimension, pos AS position, v AS segment_value
  FROM (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High'), (4, 'Jam')) t(pos, v)
  UNION ALL
  SELECT 2, 'weather_conditions', row_number() OVER (ORDER BY w), w
  FROM (SELECT DISTINCT weather_conditions AS w FROM delivery_orders WHERE weather_conditions IS NOT NULL)
  UNION ALL
  SELECT 3, 'festival', pos, v FROM (VALUES (1, 'Yes'), (2, 'No')) t(pos, v)),
seg AS (
  SELECT 'road_traffic_density' AS dimension, road_traffic_density AS v, count(*) AS n,
         {S.count_if(S.CANCELLED)} AS c FROM delivery_orders GROUP BY 2
  UNION ALL SELECT 'weather_conditions', weather_conditions, count(*), {S.count_if(S.CANCELLED)}
         FROM delivery_orders GROUP BY 2
  UNION ALL SELECT 'festival', festival, count(*), {S.count_if(S.CANCELLED)} FROM delivery_orders GROUP BY 2)
SELECT dom.dimension, dom.position::INTEGER AS position, dom.segment_value,
       coalesce(seg.n, 0)::BIGINT AS total_orders, coalesce(seg.c, 0)::BIGINT AS cancelled_orders,
       {S.rate('seg.c', 'seg.n')} AS cancellation_rate_pct
FROM dom LEFT JOIN seg ON seg.dimension = dom.dimension AND seg.v = dom.segment_value
ORDER BY dom.block, dom.position
"""


def segment_cube(orders: DataFrame) -> DataFrame:
    """Volume and rate for every traffic x weather x festival subset, subtotals included.

    ``grouping_id`` has bit 4 for traffic, 2 for weather and 1 for festival
    set when that column is rolled up, so stored NULLs stay distinguishable.
    """
    m = finish_order_measures()
    keys = ["road_traffic_density", "weather_conditions", "festival"]
    cube = orders.cube(*keys).agg(F.grouping_id().alias("grouping_id"), *order_measures())
    return cube.select(
        *keys,
        F.col("grouping_id").cast("int"),
        m["total_orders"].alias("total_orders"),
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
    ).orderBy(
        "grouping_id",
        *[F.col(k).asc_nulls_last() for k in keys],
    )


SEGMENT_CUBE_SQL = f"""
SELECT road_traffic_density, weather_conditions, festival,
       grouping(road_traffic_density, weather_conditions, festival)::INTEGER AS grouping_id,
       count(*)::BIGINT AS total_orders,
       {S.rate(S.count_if(S.CANCELLED), 'count(*)')} AS cancellation_rate_pct
FROM delivery_orders
GROUP BY CUBE (road_traffic_density, weather_conditions, festival)
ORDER BY grouping_id, road_traffic_density NULLS LAST, weather_conditions NULLS LAST, festival NULLS LAST
"""


# ---------------------------------------------------------------- distance and vehicle

# Width of a distance band in kilometres.
DISTANCE_BAND_KM = 5


def delay_by_distance_band(orders: DataFrame, band_km: int = DISTANCE_BAND_KM) -> DataFrame:
    """Volume, cancellation rate and delivery time per distance band.

    Bands are [start, start + band_km) kilometres; orders without a distance
    form their own NULL band.  Shows whether long trips drive delays and
    cancellations.
    """
    m = finish_order_measures()
    start = (F.floor(F.col("distance_km") / F.lit(band_km)) * F.lit(band_km)).cast("int")
    cells = orders.groupBy(start.alias("band_start_km")).agg(*order_measures())
    return cells.select(
        "band_start_km",
        (F.col("band_start_km") + F.lit(band_km)).alias("band_end_km"),
        m["total_orders"].alias("total_orders"),
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
        m["delivered_orders"].alias("delivered_orders"),
        m["avg_delivery_time_min"].alias("avg_delivery_time_min"),
    ).orderBy(F.col("band_start_km").asc_nulls_last())


DELAY_BY_DISTANCE_BAND_SQL = f"""
SELECT band::INTEGER AS band_start_km, (band + {DISTANCE_BAND_KM})::INTEGER AS band_end_km,
       n::BIGINT AS total_orders, {S.RATE} AS cancellation_rate_pct, d::BIGINT AS delivered_orders,
       {S.AVG_TIME} AS avg_delivery_time_min
FROM (SELECT floor(distance_km / {DISTANCE_BAND_KM}) * {DISTANCE_BAND_KM} AS band, {S.MEASURES}
      FROM delivery_orders GROUP BY 1)
ORDER BY band_start_km NULLS LAST
"""


def vehicle_rca(orders: DataFrame) -> DataFrame:
    """Cancellation rate and delivery time per vehicle type and vehicle condition (0 worst, 3 best)."""
    m = finish_order_measures()
    cells = orders.groupBy("type_of_vehicle", "vehicle_condition").agg(*order_measures())
    return cells.select(
        "type_of_vehicle",
        "vehicle_condition",
        m["total_orders"].alias("total_orders"),
        m["cancellation_rate_pct"].alias("cancellation_rate_pct"),
        m["delivered_orders"].alias("delivered_orders"),
        m["avg_delivery_time_min"].alias("avg_delivery_time_min"),
    ).orderBy(F.col("type_of_vehicle").asc_nulls_last(), F.col("vehicle_condition").asc_nulls_last())


VEHICLE_RCA_SQL = f"""
SELECT type_of_vehicle, vehicle_condition, n::BIGINT AS total_orders, {S.RATE} AS cancellation_rate_pct,
       d::BIGINT AS delivered_orders, {S.AVG_TIME} AS avg_delivery_time_min
FROM (SELECT type_of_vehicle, vehicle_condition, {S.MEASURES} FROM delivery_orders GROUP BY 1, 2)
ORDER BY type_of_vehicle NULLS LAST, vehicle_condition NULLS LAST
"""
