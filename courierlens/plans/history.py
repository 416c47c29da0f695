"""Every version of an order with the time it was valid, and tables as they stood in the past."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens.schema import EXTRACT_COLUMNS, ORDER_COLUMNS


def with_line_numbers(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Stored rows (no line number) and good rows of arrived files in one table."""
    base = stored.select(*ORDER_COLUMNS, F.lit(None).cast("bigint").alias("line_no"))
    return base.unionByName(arrived.select(*ORDER_COLUMNS, "line_no"))


def order_version_history(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row per order id and load time: the version, when it was valid and what changed.

    Of rows loaded together the one with the greatest source_file, then the greatest
    line_no counts.  ``changed_columns`` compares a version with the one before it.  All
    windows share one shuffle by order id and one sort.
    """
    rows = with_line_numbers(stored, arrived).where(F.col("order_id").isNotNull())
    order = Window.partitionBy("order_id").orderBy("loaded_at", "source_file", "line_no")
    following = F.lead("loaded_at").over(order)
    versions = rows.withColumn("_next", following).where(F.col("_next").isNull() | (F.col("_next") != F.col("loaded_at")))
    compared = EXTRACT_COLUMNS[1:]
    versions = versions.select(
        *EXTRACT_COLUMNS, "source_file", F.row_number().over(order).alias("version"), F.col("loaded_at").alias("valid_from"),
        F.col("_next").alias("valid_to"), F.lag(F.struct(*compared)).over(order).alias("_before"),
    )
    changes = [F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in compared]
    changed = F.when(F.col("version") > 1, F.array_compact(F.array(*changes)))
    return versions.withColumn("changed_columns", changed).drop("_before")


def orders_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The order table as an upsert would have left it at ``moment``: one row per order known then.

    Any report run on the result is the report of that time.
    """
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).withColumnRenamed("valid_from", "loaded_at").select(*ORDER_COLUMNS)
