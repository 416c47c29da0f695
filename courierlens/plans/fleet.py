"""How many deliveries are under way at once, per city and day, to size the rider fleet.

The load of a city changes only when a delivery starts or ends.  These changes are summed
per city and second before anything is sorted, so a day holds at most 86,400 of them
however busy the city is.  Running sums then need one window per city and day, and one
per city over its days for what is carried over midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens.functions.columns import TIME_PATTERN
from courierlens.operators.domains import filter_status
from courierlens.schema import DELIVERED

DAY = 86_400


def deliveries_under_way(orders: DataFrame) -> DataFrame:
    """city, order_id, start and end of every delivery, in seconds since 1970-01-01.

    Delivered rows with a date, a valid time and a positive delivery time count.
    """
    clock = F.split("order_time", ":")
    seconds = clock[0].cast("int") * 3600 + clock[1].cast("int") * 60 + clock[2].cast("int")
    timed = filter_status(orders, DELIVERED).where(
        F.col("order_date").isNotNull() & F.col("order_time").rlike(TIME_PATTERN) & (F.col("delivery_time_min") > 0)
    )
    start = F.unix_date("order_date").cast("bigint") * DAY + seconds
    return timed.select(
        "city", "order_id", start.alias("start"), (start + (F.col("delivery_time_min") * 60).cast("bigint")).alias("end")
    )


def load_changes(deliveries: DataFrame) -> DataFrame:
    """city, day, second and change: by how much the load moves at that second.

    An order stored more than once counts once at any moment, so each of its rows only adds
    the time after those that started before it.  Where a delivery runs over midnight the
    new day gets a change of 0, so that its load at midnight is seen.
    """
    before = Window.partitionBy("city", "order_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    parts = deliveries.withColumn("start", F.greatest("start", F.max("end").over(before))).where("start < end")
    midnights = F.sequence(F.floor(F.col("start") / DAY) + 1, F.floor(F.col("end") / DAY))
    crossed = F.when(F.floor(F.col("start") / DAY) < F.floor(F.col("end") / DAY), midnights).otherwise(F.array())

    def change(moment, by: int):
        return F.struct(moment.cast("bigint").alias("moment"), F.lit(by).alias("change"))

    changes = F.concat(
        F.array(change(F.col("start"), 1), change(F.col("end"), -1)),
        F.transform(crossed, lambda day: change(day * DAY, 0)),
    )
    moments = parts.select("city", F.inline(changes)).groupBy("city", "moment").agg(F.sum("change").alias("change"))
    return moments.select(
        "city", F.floor(F.col("moment") / DAY).alias("day"), (F.col("moment") % DAY).alias("second"), "change"
    )


def peak_concurrent_deliveries(orders: DataFrame) -> DataFrame:
    """Per city and day: the most deliveries under way at one moment, and the first such moment."""
    changes = load_changes(deliveries_under_way(orders))
    until = Window.partitionBy("city", "day").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = changes.select("city", "day", "second", F.sum("change").over(until).alias("load"), "change")
    # The load of a day is what it starts with plus its own running sum, so its peak is
    # known before the days are added up.
    days = within.groupBy("city", "day").agg(
        F.sum("change").alias("change"),
        F.max(F.struct("load", (-F.col("second")).alias("earliest"))).alias("peak"),
    )
    earlier = Window.partitionBy("city").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = days.withColumn("peak_deliveries", F.col("peak.load") + carried).where("peak_deliveries > 0")
    day = F.date_from_unix_date(F.col("day").cast("int"))
    moment = F.expr("cast(date_from_unix_date(cast(day as int)) as timestamp_ntz) + make_dt_interval(0, 0, 0, -peak.earliest)")
    return peaks.select("city", day.alias("day"), "peak_deliveries", moment.alias("peak_from")).orderBy("city", "day")


PEAK_CONCURRENT_DELIVERIES_SQL = """
WITH d AS (
  SELECT DISTINCT city, order_id, order_date + order_time::TIME AS a,
         order_date + order_time::TIME + to_seconds((delivery_time_min * 60)::BIGINT) AS b
  FROM delivery_orders
  WHERE order_status = 'Delivered' AND order_date IS NOT NULL AND delivery_time_min > 0
    AND regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
m AS (SELECT DISTINCT city, a AS t FROM d
      UNION SELECT city, unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b, INTERVAL 1 DAY)) FROM d),
l AS (SELECT m.city, m.t, count(DISTINCT d.order_id) AS n
      FROM m JOIN d ON d.city IS NOT DISTINCT FROM m.city AND d.a <= m.t AND d.b > m.t GROUP BY ALL)
SELECT city, t::DATE AS day, n::BIGINT AS peak_deliveries, t AS peak_from FROM l
QUALIFY row_number() OVER (PARTITION BY city, t::DATE ORDER BY n DESC, t) = 1
ORDER BY city NULLS FIRST, day
"""
