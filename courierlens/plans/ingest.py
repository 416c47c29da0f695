"""Ingest, monitor and merge arrived order files.

Ingest is restart-safe: each run adds its good rows to the stored order table as a
new version, together with the names of its files and its quarantined lines.  All
of it becomes visible in one step, when the version's manifest is complete.  A run
that stops half-way leaves nothing visible, and its files are picked up again by
the next run: no file is skipped or repeated.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.functions.columns import month_key
from courierlens.operators.dedupe import pick_per_key
from courierlens.operators.lookup import lookup_join
from courierlens.operators.repeats import pick_among_repeats, repeated_key_marks, split_by_marks
from courierlens.schema import EXTRACT_COLUMNS, ORDER_COLUMNS
from courierlens.sources import order_table, paths
from courierlens.sources.csv_lines import FIELD_COUNT, bad_lines, good_rows, judge_lines

QUARANTINE_COLUMNS = "source_file string, line_no bigint, line string, reason string"


def _published(spark: SparkSession, table: str, part: str, columns: str) -> DataFrame:
    """A side table (``files`` or ``quarantine``) of every published version."""
    own = set(paths.list_children(spark, f"{table}/{part}"))
    folders = [f"{table}/{part}/{v}" for v in order_table.published_versions(spark, table) if v in own]
    return spark.read.schema(columns).parquet(*folders) if folders else spark.createDataFrame([], columns)


def read_loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """Names of the order files whose rows are in the table."""
    return _published(spark, table, "files", "source_file string")


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Lines of the loaded files that could not be read as an order."""
    return _published(spark, table, "quarantine", QUARANTINE_COLUMNS)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the stored table that came from order files, with their line number."""
    rows = order_table.read_folders(spark, table, order_table.current_folders(spark, table))
    return rows.where(F.col("line_no").isNotNull()).select(*EXTRACT_COLUMNS, "source_file", "line_no", "loaded_at")


def ingest_order_files(lines: DataFrame, table: str) -> str | None:
    """Add the good rows of files not yet loaded to the stored order table, and quarantine their bad lines.

    Returns the new version, or None when every file was loaded before.  The judged
    lines are persisted so that the writes share one parse.
    """
    spark = lines.sparkSession
    new = lookup_join(lines, read_loaded_files(spark, table).distinct(), "source_file", "left_anti")
    files = new.select("source_file").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    judged = judge_lines(new).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if files.limit(1).count() == 0:
            return None
        version = paths.new_version_name()
        files.write.parquet(f"{table}/files/{version}")
        bad_lines(judged).write.parquet(f"{table}/quarantine/{version}")
        order_table.publish(good_rows(judged), table, version, order_table.current_folders(spark, table))
        return version
    finally:
        judged.unpersist()
        files.unpersist()


def file_load_summary(lines: DataFrame) -> DataFrame:
    """Per arrived file: arrival time, data lines, good and bad lines, wrong field counts.

    One aggregate over all lines of all files; header and empty lines only
    contribute the arrival time.
    """
    judged = judge_lines(lines, keep_skipped=True)
    data = F.col("is_data")
    reason = F.col("reason")
    per_file = judged.groupBy("source_file").agg(
        F.min("file_arrived_at").alias("arrived_at"),
        F.count_if(data).alias("data_lines"),
        F.count_if(data & reason.isNull()).alias("good_lines"),
        F.count_if(data & reason.isNotNull()).alias("bad_lines"),
        F.count_if(data & (reason == F.lit(FIELD_COUNT))).alias("field_count_lines"),
    )
    return per_file.select(
        "source_file",
        "arrived_at",
        *[F.col(c).cast("bigint") for c in ("data_lines", "good_lines", "bad_lines", "field_count_lines")],
    ).orderBy("arrived_at", "source_file")


def merge_latest(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row per order id over stored rows (no line number) and arrived good rows.

    The kept row has the latest loaded_at, then the greatest source_file,
    then the greatest line_no (NULL lowest).  One partial aggregate per id.
    """
    base = stored.select(*ORDER_COLUMNS, F.lit(None).cast("bigint").alias("line_no"))
    new = arrived.select(*ORDER_COLUMNS, "line_no")
    merged = pick_per_key(
        base.unionByName(new), "order_id", ["loaded_at", "source_file", "line_no"], latest=True
    )
    return merged.select(*ORDER_COLUMNS)


def upsert_order_files(
    stored: DataFrame, lines: DataFrame, table_root: str, quarantine_path: str
) -> str:
    """Write the merged order table as a new version under ``table_root`` and quarantine bad lines.

    A version folder is never rewritten, so readers of the previous version
    are unaffected and a stopped run leaves only an unreferenced folder;
    ``read_current_version`` picks the newest complete version.
    """
    judged = judge_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad_lines(judged).write.parquet(quarantine_path)
        target = paths.new_version(table_root)
        merge_latest(stored, good_rows(judged)).write.parquet(target)
        return target
    finally:
        judged.unpersist()


def read_current_version(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest version folder under ``table_root`` that finished writing."""
    return spark.read.parquet(paths.newest_version(spark, table_root)).select(*ORDER_COLUMNS)


def create_monthly_table(stored: DataFrame, table: str) -> None:
    """Start a stored order table that holds one row per order id, the latest."""
    rows = stored.select(*ORDER_COLUMNS)
    marks = repeated_key_marks(rows, "order_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        latest = pick_among_repeats(rows, "order_id", ["loaded_at", "source_file"], marks)
        order_table.store_orders_by_month(latest, table)
    finally:
        marks.unpersist()


def touched_months(table: DataFrame, arrived: DataFrame) -> list:
    """Order months an upsert of ``arrived`` rewrites: where its ids live now, and its own months.

    The stored side contributes only (order_id, month); the arrived ids are
    broadcast behind a size check, else joined by shuffle.  The result has at
    most one entry per calendar month, so it is collected.
    """
    ids = arrived.select("order_id").distinct()
    living = lookup_join(table.select("order_id", "month"), ids, "order_id", "left_semi").select("month")
    own = arrived.select(month_key().alias("month"))
    return [r["month"] for r in living.union(own).distinct().collect()]


def upsert_touched_months(table: str, lines: DataFrame, quarantine_path: str) -> list:
    """Merge arrived good rows into the monthly table, rewriting only touched months.

    Every month that holds an arrived id, or that an arrived row belongs to, is read,
    merged with the arrived rows (latest loaded_at, then source_file, then line_no) and
    written to new folders; the others stay as they are.  Stored rows whose id occurs once
    are copied file by file, so only arrived rows and what they may replace are shuffled.
    Readers see the new version once its manifest is complete.  A corrected order leaves its old month, even if it
    was the last one there.  Running it again with the same files changes no row.
    Returns the rewritten months.
    """
    spark = lines.sparkSession
    judged = judge_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad_lines(judged).write.parquet(quarantine_path)
        arrived = good_rows(judged).select(*ORDER_COLUMNS, "line_no").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            months = touched_months(order_table.read_stored_orders(spark, table), arrived)
            if not months:
                return []
            names = {"month=" + (m if m is not None else "__HIVE_DEFAULT_PARTITION__") for m in months}
            folders = order_table.current_folders(spark, table)
            touched = [f for f in folders if f.rsplit("/", 1)[-1] in names]
            current = order_table.read_folders(spark, table, touched)
            ids = current.select("order_id").unionByName(arrived.select("order_id"))
            marks = repeated_key_marks(ids, "order_id").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                copied = order_table.copy_folders(
                    spark, table, touched, lambda rows: split_by_marks(rows, "order_id", marks)[0]
                )
                single, repeated = split_by_marks(arrived, "order_id", marks)
                merged = merge_latest(split_by_marks(current, "order_id", marks)[1], repeated)
                order_table.publish(
                    single.select(*ORDER_COLUMNS).unionByName(merged),
                    table,
                    paths.new_version_name(),
                    [f for f in folders if f not in touched] + copied,
                )
            finally:
                marks.unpersist()
            return months
        finally:
            arrived.unpersist()
    finally:
        judged.unpersist()
