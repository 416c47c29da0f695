"""Ranks, period-over-period change and running shares over aggregated rows.

Windows here only ever run above an aggregate.  Where the number of groups
can grow with the data (partners, free-text reasons), ranks and running
shares are computed from a table of distinct measure values instead of one
global window: for counts that table is provably small (k distinct counts
need at least k(k+1)/2 rows), and each group then finds its rank or running
total by a join, so no single task has to see every group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlens.functions.measures import exact_share


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def competition_rank(
    groups: DataFrame,
    measure: str,
    out: str,
    partition_by: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Add a competition rank by ``measure`` descending (ties share, next skips).

    Rows with a NULL measure come after all others and share the next rank.
    Computed as 1 + the number of rows with a strictly greater measure, from
    the distinct (partition, measure) values, then joined back.  The groups
    are checkpointed first (they are an aggregate, far smaller than the
    rows), so both branches read them instead of recomputing them.
    """
    groups = groups.checkpoint(eager=True)
    keys = list(partition_by)
    values = groups.groupBy(*keys, measure).agg(F.count(F.lit(1)).alias("_ties"))
    above = (
        Window.partitionBy(*keys)
        .orderBy(F.col(measure).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    renamed = {c: f"_v{i}" for i, c in enumerate(keys + [measure])}
    values = values.select(
        *[F.col(c).alias(a) for c, a in renamed.items()],
        (F.lit(1) + F.coalesce(F.sum("_ties").over(above), F.lit(0))).cast("bigint").alias(out),
    )
    on = [F.col(c).eqNullSafe(F.col(a)) for c, a in renamed.items()]
    side = F.broadcast(values) if _bounded(values) else values
    joined = groups.join(side, on=on, how="left")
    return joined.select(*groups.columns, out)


def _bounded(df: DataFrame, max_rows: int = 1_000_000) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def dense_window_rank(
    groups: DataFrame,
    measure: str | Column,
    out: str,
    partition_by: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Competition rank by a window, for groups known to be few per partition.

    NULL measures sort last and so share the rank after all others.
    """
    w = Window.partitionBy(*partition_by).orderBy(_col(measure).desc_nulls_last())
    return groups.withColumn(out, F.rank().over(w).cast("bigint"))


def period_change(
    groups: DataFrame,
    period: str,
    measure: str,
    change_out: str | None = None,
    growth_out: str | None = None,
    partition_by: tuple[str, ...] | list[str] = (),
    growth_scale: int = 1,
    change_type: str = "decimal(18,2)",
) -> DataFrame:
    """Change and percentage growth of ``measure`` against the previous period present.

    The NULL period is nobody's previous period and gets NULL change and growth;
    growth is NULL when the previous value is 0.
    """
    w = Window.partitionBy(*partition_by, F.col(period).isNull()).orderBy(period)
    prev = F.lag(measure).over(w)
    present = F.col(period).isNotNull()
    diff = F.col(measure) - prev
    out = groups
    if change_out:
        out = out.withColumn(change_out, F.when(present, diff).cast(change_type))
    if growth_out:
        growth = F.round(F.try_divide(diff * F.lit(100), prev), growth_scale).cast("double")
        out = out.withColumn(growth_out, F.when(present, growth))
    return out


def share_of_total(groups: DataFrame, measure: str, out: str, scale: int) -> DataFrame:
    """Each group's measure as a percentage of the grand total, rounded once."""
    total = F.sum(measure).over(Window.partitionBy())
    return groups.withColumn(out, exact_share(measure, total, scale).cast("double"))


def running_total(rows: DataFrame, step: Column, order: list[Column], out: str) -> DataFrame:
    """Add the running sum of ``step`` in ``order``, which must leave no ties.

    Rows are sorted into ranges; each range sums its own rows on top of the total of the
    ranges before it.  So no task sees all rows, and only one row per range is broadcast.
    """
    ranged = (
        rows.withColumn("_step", step)
        .repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("_range")
        .agg(F.sum("_step").alias("_sum"))
        .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.join(F.broadcast(starts), "_range")
    return summed.withColumn(out, F.col("_start") + F.sum("_step").over(inside)).select(*rows.columns, out)


def running_share(
    groups: DataFrame,
    measure: str,
    key: str,
    mode: str = "peers",
    share_out: str = "share_pct",
    cumulative_out: str = "cumulative_pct",
    scale: int = 1,
) -> DataFrame:
    """Pareto shares in order of ``measure`` descending, ``key`` ascending (NULL last).

    ``share_out`` is 100 * measure / total.  ``cumulative_out`` depends on mode:

    - ``peers``: over all groups whose measure is at least this group's, so
      tied groups share one value (the SQL default RANGE frame);
    - ``rows``: row-by-row running total in the full order;
    - ``rounded``: running sum of the already rounded shares, rounded again.

    Shares of ``peers`` come from the table of distinct measure values, the other two
    from ``running_total``.
    """
    if mode not in ("peers", "rows", "rounded"):
        raise ValueError(f"unknown running share mode: {mode}")
    m = F.col(measure)
    values = groups.groupBy(measure).agg(F.sum(measure).alias("_tie_sum"))
    reached = Window.orderBy(m.desc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = values.withColumn("_total", F.sum("_tie_sum").over(Window.partitionBy()))
    values = values.withColumn("_reached", F.sum("_tie_sum").over(reached))
    values = values.withColumn("_share", exact_share(m, "_total", scale))
    joined = groups.join(values, measure, "left")
    order = [m.desc_nulls_last(), F.col(key).asc_nulls_last()]
    if mode == "peers":
        cum = exact_share("_reached", "_total", scale)
    elif mode == "rows":
        joined = running_total(joined, m, order, "_running")
        cum = exact_share("_running", "_total", scale)
    else:
        joined = running_total(joined, F.col("_share"), order, "_running")
        cum = F.round("_running", scale)
    joined = joined.withColumn(share_out, F.col("_share").cast("double"))
    joined = joined.withColumn(cumulative_out, cum.cast("double"))
    return joined.select(*groups.columns, share_out, cumulative_out)
