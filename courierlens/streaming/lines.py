"""Quarantine unparseable lines of arriving order files and count good lines per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courierlens.sources import paths
from courierlens.sources.csv_lines import bad_lines, judge_lines
from courierlens.streaming.common import deal_out_lines, start


def stream_quarantine_lines(
    lines: DataFrame, quarantine_path: str, counts_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Route bad lines to ``quarantine_path`` and good-line counts per file to ``counts_path``.

    Each micro-batch writes under its own ``batch=<id>`` folder, a new version if the
    batch is replayed after a restart, and ``read_batches`` counts every file once.
    A file always arrives whole within one micro-batch.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        judged = judge_lines(deal_out_lines(batch)).persist()
        try:
            bad_lines(judged).write.parquet(paths.new_version(f"{quarantine_path}/batch={batch_id}"))
            judged.groupBy("source_file").agg(
                F.count_if(F.col("reason").isNull()).alias("good_lines"),
                F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
            ).write.parquet(paths.new_version(f"{counts_path}/batch={batch_id}"))
        finally:
            judged.unpersist()

    return start(lines.writeStream.foreachBatch(process), checkpoint, available_now)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Union of the newest version of every micro-batch written under ``path``."""
    return spark.read.schema(schema).parquet(*paths.newest_batches(spark, path))
