"""Hourly order counts per city by order time, finalised after a lateness allowance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courierlens.functions.columns import TIME_PATTERN
from courierlens.schema import CANCELLED
from courierlens.streaming.common import start


def order_timestamp() -> Column:
    """Order date and a valid HH:mm:ss time as an event-time timestamp (session time zone).

    NULL when either part is missing or the time is not exactly HH:mm:ss.
    """
    valid = F.col("order_time").rlike(TIME_PATTERN)
    text = F.concat_ws(" ", F.col("order_date").cast("string"), F.col("order_time"))
    return F.when(
        valid & F.col("order_date").isNotNull(), F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss")
    )


def hourly_counts(timed: DataFrame) -> DataFrame:
    """Order and cancellation counts per (hour window, city) of rows with ``order_ts``."""
    counts = timed.groupBy(F.window("order_ts", "1 hour"), "city").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == F.lit(CANCELLED)).alias("cancelled_orders"),
    )
    return counts.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "city",
        "total_orders",
        "cancelled_orders",
    )


def timed_orders(orders: DataFrame) -> DataFrame:
    timed = orders.select("city", "order_status", order_timestamp().alias("order_ts"))
    return timed.where(F.col("order_ts").isNotNull())


def city_order_windows(orders: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Streaming plan: per (hour window, city) order and cancellation counts.

    The watermark trails the latest order time seen by ``lateness``; a window
    is emitted once, in the micro-batch whose watermark passes its end, and
    rows reaching it in a later micro-batch are dropped as late, so no window
    is emitted twice.  State holds only open windows.
    """
    return hourly_counts(timed_orders(orders).withWatermark("order_ts", lateness))


def account_for_all_orders(emitted: DataFrame, orders: DataFrame) -> DataFrame:
    """Windows that the stream emitted, and the orders it received but has not counted there.

    ``part`` is 'final' for emitted counts.  Orders that came after their window was closed
    are 'late'; those of windows after the last emitted one are 'open', as they may still
    be counted.  Together the parts add up to all orders with a time.
    """
    counts = ["total_orders", "cancelled_orders"]
    received = hourly_counts(timed_orders(orders))
    taken = emitted.select("window_start", "window_end", "city", *((-F.col(c)).alias(c) for c in counts))
    rest = received.unionByName(taken).groupBy("window_start", "window_end", "city").agg(*(F.sum(c).alias(c) for c in counts))
    last = emitted.agg(F.max("window_end")).first()[0]
    closed = F.col("window_end") <= F.lit(last).cast("timestamp_ntz")
    part = F.when(closed, "late").otherwise("open")
    return emitted.withColumn("part", F.lit("final")).unionByName(rest.where("total_orders > 0").withColumn("part", part))


def stream_city_order_windows(
    orders: DataFrame, out_path: str, checkpoint: str, lateness: str = "2 days", available_now: bool = True
) -> StreamingQuery:
    """Append each finalised (window, city) count to the Parquet table at ``out_path``."""
    writer = city_order_windows(orders, lateness).writeStream.outputMode("append").format(
        "parquet"
    ).option("path", out_path)
    return start(writer, checkpoint, available_now)
