"""Arrived order files that repeat an earlier file, so that their orders aren't counted twice.

Files are compared as sets of lines.  Files with the same set are compared only once.
For the others, only a file's rarest lines look for partners: if a file shares at least
half of its lines with another, that other file must hold one of them.  A line found in
most files therefore pairs no files, and no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens.sources.csv_lines import clean_line


def file_contents(lines: DataFrame) -> DataFrame:
    """The distinct data lines of every file, as (source_file, line_hash) with 256-bit hashes."""
    text = clean_line(F.col("line"))
    data = lines.where((F.col("line_no") != 1) & (text != ""))
    return data.select("source_file", F.unhex(F.sha2(text, 256)).alias("line_hash")).distinct()


def _rarest_lines(contents: DataFrame, sizes: DataFrame, min_share: float) -> DataFrame:
    """Lines of each file among which any file that holds ``min_share`` of it must have one.

    Lines that no other file has are left out: they find nobody.
    """
    files_with = contents.groupBy("line_hash").agg(F.count("*").alias("files"))
    ranked = contents.join(files_with, "line_hash").checkpoint()
    # Cut by how many files have a line, not line by line: a few rows per file, however long it is.
    rarer = Window.partitionBy("source_file").orderBy("files").rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        ranked.groupBy("source_file", "files").agg(F.count("*").alias("lines"))
        .withColumn("before", F.coalesce(F.sum("lines").over(rarer), F.lit(0)))
    )
    missing = F.col("data_lines") - F.greatest(F.ceil(F.col("data_lines") * min_share), F.lit(1))
    wanted = steps.join(sizes, "source_file").where((F.col("before") <= missing) & (F.col("files") > 1))
    return ranked.join(wanted.select("source_file", "files"), ["source_file", "files"], "left_semi").select(
        "source_file", "line_hash"
    )


def find_resent_files(lines: DataFrame, min_share: float = 0.5) -> DataFrame:
    """One row per file and earlier file that holds at least ``min_share`` of its data lines.

    Of files that arrived together, the one with the lesser name is the earlier.
    """
    contents = file_contents(lines).checkpoint()
    arrivals = lines.groupBy("source_file").agg(F.min("file_arrived_at").alias("arrived"))
    # Sums and exclusive-ors don't depend on the order of lines.
    content = contents.groupBy("source_file").agg(
        F.count("*").alias("data_lines"),
        F.sum(F.xxhash64("line_hash").cast("decimal(38,0)")).alias("sum"),
        F.bit_xor(F.xxhash64(F.lit(1), "line_hash")).alias("xor"),
    )
    same = ["data_lines", "sum", "xor"]
    firsts = content.groupBy(*same).agg(F.min("source_file").alias("like"))
    files = content.join(firsts, same).join(arrivals, "source_file").select("source_file", "arrived", "like", "data_lines").checkpoint()

    sizes = files.where("source_file = like").select("source_file", "data_lines")
    distinct = contents.join(sizes, "source_file", "left_semi").checkpoint()
    held = distinct.select(F.col("source_file").alias("other"), "line_hash")
    candidates = (
        _rarest_lines(distinct, sizes, min_share).join(held, "line_hash").where("source_file <> other")
        .select("source_file", "other").distinct()
    )
    common = (
        candidates.join(distinct, "source_file").join(held, ["other", "line_hash"], "left_semi")
        .groupBy("source_file", "other").agg(F.count("*").alias("common_lines"))
    )
    itself = sizes.select("source_file", F.col("source_file").alias("other"), F.col("data_lines").alias("common_lines"))
    pairs = common.unionByName(itself).toDF("like", "other", "common_lines")

    earlier = files.select(
        F.col("source_file").alias("earlier_file"), F.col("arrived").alias("earlier_arrived"), F.col("like").alias("other")
    )
    is_earlier = F.struct("earlier_arrived", "earlier_file") < F.struct("arrived", "source_file")
    return (
        files.join(pairs.where(F.col("common_lines") > 0), "like")
        .where(F.col("common_lines") >= F.col("data_lines") * min_share)
        .join(earlier, "other").where(is_earlier)
        .select(
            "source_file", "earlier_file", "data_lines", "common_lines",
            (F.col("common_lines") == F.col("data_lines")).alias("is_full"),
        )
    )
