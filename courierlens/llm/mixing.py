"""Mix sources to target weights by repeating documents.

Every source gets a target number of words: its weight's part of ``share`` times all
words, but at most ``most`` times its own; what a source can't take goes to the others
by weight.  A source's rate is its target over its size.  A document is taken
floor(rate) times, and once more if a number drawn from a hash of its id lies below the
rate's fraction.  In a small source such draws can miss the target by far, so the limit is
moved from the fraction to where the drawn words come nearest to it.  That needs only the
words per slice of draws: reruns agree, and no source is gathered in one place.

Everything runs on DataFrame functions.  A NULL text has no words, a NULL source is a
source of its own, and an empty table gives an empty mix.  Rows that repeat an id share
its draw.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlens.llm.common import WORD_PATTERN, stored


@dataclass(frozen=True)
class Mix:
    """Weights of the sources in code-point order (NULL last), repeating; total share; most repeats; draw seed."""

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    share: float = 1.5
    most: float = 2.0
    seed: int = 17


def word_count() -> Column:
    return F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def _numbered(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 in code-point order, NULL last: in each range, plus the ranges before."""
    ordered = sources.repartitionByRange(F.asc_nulls_last("source")).withColumn("range", F.spark_partition_id())
    ranged = stored(sources.sparkSession, ordered, "sources")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.asc_nulls_last("source"))) - 1
    return ranged.withColumn("place", place).join(offsets, "range").withColumn("place", F.col("place") + F.col("offset"))


def source_targets(sizes: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """source, source_size, target and rate from rows of (source, size)."""
    sources = _numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weights = F.array(*(F.lit(float(w)) for w in mix.weights))
    weighted = stored(
        sizes.sparkSession,
        sources.select(
            "source", "source_size", F.get(weights, (F.col("place") % len(mix.weights)).cast("int")).alias("weight"),
            (F.col("source_size") * float(mix.most)).alias("cap"),
        ),
        "weighted_sources",
    )
    # Words per unit of weight: raised until no further source reaches its cap.
    level, full = 0.0, -1
    while True:
        capped = F.col("weight") * level >= F.col("cap") if full >= 0 else F.lit(False)
        found = weighted.agg(
            F.sum("source_size").alias("words"), F.sum(capped.cast("int")).alias("full"),
            F.sum(F.when(capped, F.col("cap")).otherwise(0.0)).alias("given"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if not found["words"] or not found["open"] or found["full"] == full:
            break
        full, level = found["full"], (mix.share * found["words"] - found["given"]) / found["open"]
    target = F.least(F.col("weight") * level, F.col("cap"))
    return weighted.select(
        "source", "source_size", target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


# Slices that the draws are cut into to place a source's limit.
SLICES = 4096


def draw(mix: Mix = Mix()) -> Column:
    """A number from 0 to below 1 that depends on the id alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(mix.seed), F.col("doc_id")), 11) / F.lit(float(2**53))


def source_limits(sizes: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """source, source_size, target, rate and the limit of draws, from rows of (source, doc_id, size)."""
    slices = sizes.groupBy("source", F.floor(draw(mix) * SLICES).alias("slice")).agg(F.sum("size").alias("size"))
    slices = stored(sizes.sparkSession, slices, "slices")
    targets = stored(sizes.sparkSession, source_targets(slices, mix), "targets")
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    until = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = targets.select("source", F.lit(-1).cast("bigint").alias("slice"), F.lit(0).cast("bigint").alias("size"))
    drawn = slices.unionByName(start).withColumn("drawn", F.sum("size").over(until))
    missed = F.struct(F.abs(F.col("drawn") - wanted).alias("missed"), "slice")
    fields = ("source_size", "target", "rate")
    limits = _with_targets(drawn, targets).groupBy("source").agg(F.min(missed).alias("best"), *(F.first(c).alias(c) for c in fields))
    return limits.select("source", *fields, ((F.col("best.slice") + 1) / F.lit(float(SLICES))).alias("limit"))


def copies(mix: Mix = Mix()) -> Column:
    """How often a document is taken: the whole part of its source's rate, and a draw for the rest."""
    return F.floor("rate").cast("int") + (draw(mix) < F.col("limit")).cast("int")


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    named = targets.withColumnRenamed("source", "target_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("target_source")))


def mix_plan(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken (words) of every document."""
    spark = docs.sparkSession
    sizes = stored(spark, docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count().alias("size")), "sizes")
    limits = stored(spark, source_limits(sizes, mix), "limits")
    planned = _with_targets(sizes, limits).withColumn("copies", copies(mix))
    return planned.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    sizes = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count().alias("size"))
    limits = stored(docs.sparkSession, source_limits(sizes, mix), "limits")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").cast("string").alias("source"), "doc_id")
    taken = _with_targets(rows, limits).withColumn("copies", copies(mix))
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
