"""Keep one row per key, chosen by an ordering.

Planned as ``row_number() = 1`` over a window partitioned by the key.  The rows are dealt
out by key first and sorted only then: adaptive execution sizes those partitions, while a
sort before the shuffle would hold all rows that a task scans, which are several times
larger in memory than in Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    key: str,
    order_by: list[str | Column],
    latest: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the one with the greatest (or least) ``order_by`` tuple.

    NULL sorts lowest in every position.  Rows that tie on the ordering are
    interchangeable for the caller; any one of them is kept.
    """
    cols = columns or df.columns
    terms = [F.col(c) if isinstance(c, str) else c for c in order_by]
    order = [t.desc_nulls_last() if latest else t.asc_nulls_first() for t in terms]
    w = Window.partitionBy(key).orderBy(*order)
    picked = df.repartition(key).select(*cols, F.row_number().over(w).alias("_pick"))
    return picked.where(F.col("_pick") == 1).drop("_pick")
