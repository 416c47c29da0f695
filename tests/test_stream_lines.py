"""Arriving order lines are parsed by all tasks, however few files they come in."""

from pyspark.sql import functions as F

from courierlens.streaming.common import deal_out_lines


def test_lines_of_one_file_are_dealt_out_to_many_tasks(spark):
    lines = spark.range(5_000).coalesce(1).select(F.lit("a.csv").alias("source_file"), F.col("id").alias("line_no"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in deal_out_lines(lines).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(sizes) == 8 and max(sizes) < 1_000
