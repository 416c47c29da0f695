"""Top-k per group.

``row_number() <= k`` over a partitioned window lets Spark insert a partial
group limit before the shuffle, so each task forwards at most k rows per
group however hot the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column],
    k: int,
    position_out: str = "position",
) -> DataFrame:
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    ranked = df.withColumn(position_out, F.row_number().over(w))
    return ranked.where(F.col(position_out) <= k)
