"""Find the rows whose key may occur more than once, without moving whole rows.

Only hashes of the keys are shuffled.  Those that occur more than once are marked in a
bitmap of at most 16 MB, which every task gets.  Other keys can share a mark, so a marked
row may still be the only one of its key, but a row without a mark surely is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.operators.dedupe import pick_per_key

# Marks in all, and in one bitmap of ``bitmap_construct_agg``.
MARKS = 1 << 27
BITMAP_MARKS = 1 << 15


def _place(key_hash: Column) -> tuple[Column, Column]:
    """(bitmap, position in it) of the mark for a hash."""
    mark = F.pmod(key_hash, F.lit(MARKS))
    return F.shiftright(mark, 15), mark.bitwiseAND(F.lit(BITMAP_MARKS - 1))


def repeated_key_marks(rows: DataFrame, key: str) -> DataFrame:
    """Bitmaps (at most 4,096 rows) that mark every key occurring more than once; NULL counts as a key."""
    hashes = rows.select(F.xxhash64(key).alias("_hash")).groupBy("_hash").count()
    bitmap, position = _place(F.col("_hash"))
    repeated = hashes.where(F.col("count") > 1).select(bitmap.alias("_bitmap"), position.alias("_position"))
    return repeated.groupBy("_bitmap").agg(F.bitmap_construct_agg("_position").alias("_marks"))


def split_by_marks(rows: DataFrame, key: str, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose key is surely not marked, the others); neither is shuffled."""
    bitmap, position = _place(F.xxhash64(key))
    byte = F.substring("_marks", (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position.bitwiseAND(F.lit(7)).cast("int"))
    found = rows.withColumn("_bitmap", bitmap).join(F.broadcast(marks), "_bitmap", "left")
    marked = F.coalesce(bit == 1, F.lit(False))
    return found.where(~marked).select(*rows.columns), found.where(marked).select(*rows.columns)


def pick_among_repeats(rows: DataFrame, key: str, order_by: list[str | Column], marks: DataFrame) -> DataFrame:
    """The latest row per key, as ``pick_per_key`` keeps it; only rows with a marked key are shuffled.

    ``marks`` come from ``repeated_key_marks`` over these rows or more.
    """
    single, repeated = split_by_marks(rows, key, marks)
    return single.unionByName(pick_per_key(repeated, key, order_by))
