"""Stream sources and the shared pattern for streamed reports.

A streamed report keeps only additive counts and sums as streaming state
(one row per group, never per order), emits the complete state after each
micro-batch, and finishes rates, ranks and growth in ``foreachBatch``,
publishing a new version of its output.  Progress and state live in the checkpoint folder,
so a restarted query resumes where it stopped without losing or repeating
rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courierlens.schema import CSV_LINES_SCHEMA, ORDER_SCHEMA
from courierlens.sources import paths


def order_row_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order rows (the stored table's 22 columns) from Parquet files landing in ``path``."""
    reader = spark.readStream.schema(ORDER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def csv_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order-file lines (source_file, line_no, line, file_arrived_at) landing in ``path``."""
    reader = spark.readStream.schema(CSV_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def deal_out_lines(batch: DataFrame) -> DataFrame:
    """The lines of a micro-batch, dealt out evenly to all tasks.

    A file is read by one task, and parsing a line costs far more than moving it.
    """
    return batch.repartition("source_file", "line_no")


def start(writer, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if interval:
        writer = writer.trigger(processingTime=interval)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def complete_report(
    aggregate: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode and publish ``finish(state)`` after each batch.

    ``read_report`` returns the newest version; of its own versions a run keeps the last two.
    """
    written: list[str] = []

    def publish(state: DataFrame, batch_id: int) -> None:
        folder = paths.new_version(out_path)
        # Sorting a report reads it twice; without this, the batch would be read and aggregated twice.
        # The rows are few, and if an executor is lost with them, the batch is replayed.
        finish(state.localCheckpoint()).write.parquet(folder)
        written.append(folder)
        paths.keep_newest(state.sparkSession, written)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, available_now)


def read_report(spark: SparkSession, out_path: str) -> DataFrame:
    """The report as of the last finished micro-batch."""
    return spark.read.parquet(paths.newest_version(spark, out_path))
