"""Small relational helpers used by the reports: declared domains, stacking, thresholds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_domain(domain: DataFrame, groups: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Groups by key, plus every key of ``domain`` that they lack, with 0 in each measure.

    The declared keys join as zero rows of one more small aggregate, so ``groups`` is
    computed once, whatever it reads.
    """
    zeros = domain.select(*keys, *[F.lit(0).alias(m) for m in measures])
    both = groups.select(*keys, *measures).unionByName(zeros)
    return both.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def domain_position(column: str | Column, values: list) -> Column:
    """1-based position of a value in a declared list (0 when absent), for ordering."""
    col = F.col(column) if isinstance(column, str) else column
    return F.array_position(F.array(*[F.lit(v) for v in values]), col)


def stack_reports(frames: list[DataFrame]) -> DataFrame:
    """Append same-shaped tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def min_support(groups: DataFrame, count_column: str, n: int) -> DataFrame:
    """Groups with at least ``n`` rows (inclusive)."""
    return groups.where(F.col(count_column) >= n)


def filter_status(orders: DataFrame, status: str) -> DataFrame:
    """Rows whose order_status is exactly ``status``; pushed into the scan."""
    return orders.where(F.col("order_status") == F.lit(status))
