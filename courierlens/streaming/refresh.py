"""Keep the saved report bundle current as order files arrive.

State is the table of additive report cells (one row per report group).
Batch ``n`` reads the state of batch ``n - 1`` (or the cells of the stored
orders for the first batch), adds the cells of the batch's good rows and
writes the result as state ``n``; then a new version of the bundle is finished
from it.  A replayed batch recomputes the same state from the same
predecessor, so a restart neither skips nor double-counts a file.

Batch ``n`` starts only after batch ``n - 1`` has committed, so from then on
no replay can need state ``n - 2``; the query removes it when it made that
folder itself, keeping two state folders and two bundles at any time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courierlens.plans.bundle import finish_bundle, merge_cells, report_cells, write_tables
from courierlens.sources import paths
from courierlens.sources.csv_lines import bad_lines, good_rows, judge_lines
from courierlens.sources.sinks import CSV_READ_OPTIONS
from courierlens.streaming.common import deal_out_lines, start


def _state_path(state_dir: str, batch_id: int) -> str:
    return f"{state_dir}/batch={batch_id:012d}"


def refresh_reports(
    spark: SparkSession,
    lines: DataFrame,
    stored_orders: DataFrame,
    city_dim: DataFrame,
    out_dir: str,
    state_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the refresh over a stream of order-file lines; returns the running query."""
    base = f"{state_dir}/base"
    if not any(paths.exists(spark, f"{base}/{v}/_SUCCESS") for v in paths.list_children(spark, base)):
        report_cells(stored_orders).write.parquet(paths.new_version(base))
    states: list[str] = []
    bundles: list[str] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        judged = judge_lines(deal_out_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad_lines(judged).write.parquet(paths.new_version(f"{quarantine_dir}/batch={batch_id}"))
            previous = base if batch_id == 0 else _state_path(state_dir, batch_id - 1)
            # Without the state before, earlier files would vanish from the reports: this fails.
            before = spark.read.parquet(paths.newest_version(spark, previous))
            own = _state_path(state_dir, batch_id)
            if not paths.exists(spark, own):
                states.append(own)
            target = paths.new_version(own)
            merge_cells(before.unionByName(report_cells(good_rows(judged)))).write.parquet(target)
        finally:
            judged.unpersist()
        bundles.append(paths.new_version(out_dir))
        write_tables(finish_bundle(spark.read.parquet(target), city_dim), bundles[-1], "csv")
        paths.keep_newest(spark, states)
        paths.keep_newest(spark, bundles)

    return start(lines.writeStream.foreachBatch(process), checkpoint, available_now)


def bundle_row_counts(spark: SparkSession, out_dir: str, reports: list[str]) -> DataFrame:
    """(report, rows) for each report of the newest bundle under ``out_dir``."""
    folder = paths.newest_version(spark, out_dir)
    counts = [
        (name, spark.read.options(**CSV_READ_OPTIONS).csv(f"{folder}/{name}").count())
        for name in reports
    ]
    return spark.createDataFrame(counts, "report string, rows bigint")
