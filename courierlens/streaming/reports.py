"""Streamed headline KPIs, monthly trend, festival effect and hourly load monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courierlens.functions.columns import month_key
from courierlens.functions.measures import order_measures
from courierlens.plans import kpis, rca
from courierlens.schema import CANCELLED
from courierlens.streaming.common import complete_report


def stream_headline_kpis(
    orders: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the headline figures at ``out_path`` equal to a batch run over every row so far."""
    state = orders.groupBy().agg(*order_measures())
    return complete_report(state, kpis.finish_headline, out_path, checkpoint, available_now)


def stream_monthly_trend(
    orders: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the monthly trend current; a late row rewrites its month and the next month's growth.

    No watermark: state is one row per month, so late rows of any age still count.
    """
    state = orders.groupBy(month_key().alias("month")).agg(*order_measures())
    return complete_report(state, kpis.finish_monthly, out_path, checkpoint, available_now)


def festival_day_counts(orders: DataFrame) -> DataFrame:
    """Orders, cancellations and a bitmap of the days with orders, per festival value.

    A stream can't count distinct days.  A bitmap has one bit per day and a fixed size of
    4 KB for 32,768 days, so it can be kept as state and a repeated day counts once.
    """
    day = F.unix_date("order_date").cast("bigint")
    return orders.groupBy("festival", F.bitmap_bucket_number(day).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_status") == F.lit(CANCELLED)).alias("c"),
        F.bitmap_construct_agg(F.bitmap_bit_position(day)).alias("days"),
    )


def finish_festival_effect(state: DataFrame) -> DataFrame:
    per_value = state.groupBy("festival").agg(
        F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum(F.bitmap_count("days")).alias("days")
    )
    return rca.finish_per_active_day(per_value, ["festival"]).orderBy(F.col("festival").asc_nulls_last())


def stream_festival_effect(
    orders: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the comparison of festival and normal days equal to a batch run over every row so far."""
    return complete_report(festival_day_counts(orders), finish_festival_effect, out_path, checkpoint, available_now)


def finish_hourly_arrivals(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("rows").cast("bigint"),
        F.col("cancelled_orders").cast("bigint"),
    ).orderBy("window_start")


def hourly_arrival_counts(orders: DataFrame) -> DataFrame:
    """Rows and cancellations per whole clock hour of loaded_at (works on batch or stream)."""
    return orders.groupBy(F.window("loaded_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_status") == F.lit(CANCELLED)).alias("cancelled_orders"),
    )


def stream_hourly_arrivals(
    orders: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Live count of rows and cancellations landing per hour of load time."""
    return complete_report(
        hourly_arrival_counts(orders), finish_hourly_arrivals, out_path, checkpoint, available_now
    )
