"""The row that follows each row of a table by key, with every row shuffled once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlens.llm.common import stored

BLOCK_ROWS = 250
MOST_RANGES = 1_000


def with_next(
    rows: DataFrame,
    key: str,
    columns: list[str],
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The key, the named columns, and those columns of the row with the next key as struct ``next``.

    ``derive`` may add some of these columns to the rows; it is applied after the shuffle,
    so what it adds is computed once and isn't moved.  The last key is followed by the
    first.  Rows without a key follow nothing: their ``next`` is NULL.  Keys are integers
    and shouldn't repeat; rows with the same key follow each other in any order.

    Keys are cut into ranges with about as many rows each, at most ``MOST_RANGES``, and a
    range into blocks of equal width.  So a far-away key can widen the blocks of its own
    range only.  The first row of each block is sent a second time, to the block before.
    """
    values = F.struct(*columns)
    keyed = rows.where(F.col(key).isNotNull())
    unkeyed = derive(rows.where(F.col(key).isNull())).select(key, *columns)
    unkeyed = unkeyed.withColumn("next", F.when(F.lit(False), values))
    count, cuts = keyed.agg(
        F.count(key), F.percentile_approx(F.col(key).cast("bigint"), [i / MOST_RANGES for i in range(MOST_RANGES + 1)])
    ).first()
    if not count:
        return unkeyed

    bounds = sorted({*cuts[: -1 : max(1, MOST_RANGES * block_rows // count)], cuts[-1]})
    parts = -(-count // (block_rows * len(bounds)))  # blocks in a range
    spread = keyed.withColumn("block", _block(F.col(key).cast("bigint"), bounds, parts))
    ends = stored(rows.sparkSession, _block_ends(spread, key, parts), "block_ends")
    edges = derive(keyed.join(ends, F.col(key) == F.col("next_key")).dropDuplicates(["ends"])).select(
        "ends", values.alias("edge")
    )
    inside = F.lead(values).over(Window.partitionBy("block").orderBy(key))
    # With a stated number of tasks, short texts aren't gathered in a few of them: what
    # ``derive`` does may take far longer than reading.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = derive(spread.repartition(tasks, "block")).select(key, "block", *columns).withColumn("inside", inside)
    followed = found.join(edges, F.col("block") == F.col("ends")).select(
        key, *columns, F.coalesce("inside", "edge").alias("next")
    )
    return followed.unionByName(unkeyed)


def _block_ends(spread: DataFrame, key: str, parts: int) -> DataFrame:
    """For each block that has rows (``ends``), the first key of the next such block."""
    firsts = spread.groupBy("block").agg(F.min(key).alias("first_key")).withColumn("range", F.floor(F.col("block") / parts))
    # At most one row per range.
    starts = dict(firsts.groupBy("range").agg(F.min("first_key")).collect())
    order = sorted(starts)
    after = F.create_map(*(F.lit(v) for here, then in zip(order, order[1:] + order[:1]) for v in (here, starts[then])))
    following = F.lead("first_key").over(Window.partitionBy("range").orderBy("block"))
    return firsts.select(F.col("block").alias("ends"), F.coalesce(following, after[F.col("range")]).alias("next_key"))


def _block(key: Column, bounds: list[int], parts: int) -> Column:
    """Number of a key's block; it never falls as the key grows."""
    limits = F.array(*(F.lit(bound) for bound in bounds)).cast("array<bigint>")
    place = F.greatest(F.size(F.filter(limits, lambda bound: bound <= key)), F.lit(1)).cast("bigint")
    low, high = F.get(limits, (place - 1).cast("int")), F.get(limits, place.cast("int"))
    share = (key.cast("double") - low) / F.nullif(high.cast("double") - low, F.lit(0.0))
    part = F.least(F.greatest(F.floor(share * parts), F.lit(0)), F.lit(parts - 1))
    return place * parts + part
