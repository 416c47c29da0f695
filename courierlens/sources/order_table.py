"""The stored order table: month folders, and manifests that name the current ones.

A writer puts its rows into new month folders and then writes a manifest that names
every current folder.  Readers use the newest complete manifest, so they see a whole
version, and a run that stops half-way changes nothing.  No earlier folder is rewritten
or removed.  Writers of one table must take turns.

Rows loaded from order files keep their ``line_no``, and the names of these files are
published with the rows: a file counts as loaded only if its rows are visible.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courierlens.functions.columns import month_key
from courierlens.schema import ORDER_COLUMNS, ORDER_SCHEMA
from courierlens.sources import paths

STORED_SCHEMA = T.StructType(ORDER_SCHEMA.fields + [T.StructField("month", T.StringType(), True)])
LINE_SCHEMA = T.StructType(STORED_SCHEMA.fields + [T.StructField("line_no", T.LongType(), True)])


def write_month_partitions(orders: DataFrame, path: str, files_per_month: int | None = None) -> None:
    """Write orders to a new folder, one sub-folder per order month.

    Rows are range-partitioned on (month, city, order_date), so tasks stay
    balanced even when one month or city is hot, each task writes into few
    month folders, and files hold sorted city ranges whose Parquet min/max
    statistics let reads by city skip files.  Rows without an order_date go
    to the default partition folder and read back with a NULL month.  Unless
    ``files_per_month`` is given, adaptive execution sets the number of ranges by
    their size, so a small load writes few files.
    """
    parts = [files_per_month] if files_per_month else []
    own = [c for c in [*ORDER_COLUMNS, "line_no"] if c in orders.columns]
    # The id comes last so that even one busy day of a city can be split.
    laid_out = (
        orders.select(*own, month_key().alias("month"))
        .repartitionByRange(*parts, "month", "city", "order_date", "order_id")
        .sortWithinPartitions("month", "city", "order_date")
    )
    laid_out.write.partitionBy("month").parquet(path)


def publish(
    orders: DataFrame, table: str, version: str, kept: list[str] | None = None, files_per_month: int | None = None
) -> None:
    """Add the orders as month folders of a new version; these and ``kept`` are then current."""
    spark = orders.sparkSession
    write_month_partitions(orders, f"{table}/data/{version}", files_per_month)
    written = [f for f in paths.list_children(spark, f"{table}/data/{version}") if f.startswith("month=")]
    current = [*(kept or []), *(f"{version}/{folder}" for folder in written)]
    spark.createDataFrame([(f,) for f in current], "folder string").coalesce(1).write.parquet(
        f"{table}/manifest/{version}"
    )


def copy_folders(
    spark: SparkSession, table: str, folders: list[str], keep: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Copy the rows that ``keep`` leaves of some month folders; returns the new folders, one per month.

    ``keep`` only filters, so no row is shuffled or sorted and files stay city ranges.
    """
    version = paths.new_version_name()
    months: dict[str, list[str]] = {}
    for folder in folders:
        months.setdefault(folder.rsplit("/", 1)[-1], []).append(folder)
    for month, own in months.items():
        keep(read_folders(spark, table, own)).select(*ORDER_COLUMNS).write.parquet(f"{table}/data/{version}/{month}")
    return [f"{version}/{month}" for month in months]


def published_versions(spark: SparkSession, table: str) -> list[str]:
    """Versions whose manifest is complete, oldest first."""
    versions = paths.list_children(spark, f"{table}/manifest")
    return [v for v in versions if paths.exists(spark, f"{table}/manifest/{v}/_SUCCESS")]


def current_folders(spark: SparkSession, table: str) -> list[str]:
    """Month folders (version/month=...) of the current version; none if nothing was published."""
    versions = published_versions(spark, table)
    if not versions:
        return []
    manifest = spark.read.schema("folder string").parquet(f"{table}/manifest/{versions[-1]}")
    return [r["folder"] for r in manifest.collect()]


def read_folders(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    """Rows of some month folders, with month and line_no (NULL for rows not loaded from a file)."""
    if not folders:
        return spark.createDataFrame([], LINE_SCHEMA)
    reader = spark.read.schema(LINE_SCHEMA).option("basePath", f"{table}/data")
    return reader.parquet(*(f"{table}/data/{f}" for f in folders)).select(*LINE_SCHEMA.names)


def store_orders_by_month(orders: DataFrame, table: str, files_per_month: int | None = None) -> None:
    """Replace the rows of a table, laid out by month.

    The orders may come from the table itself: this merges the small folders that many
    loads leave.  Files loaded before stay known as loaded.
    """
    publish(orders, table, paths.new_version_name(), files_per_month=files_per_month)


def read_stored_orders(spark: SparkSession, table: str) -> DataFrame:
    """The current rows with their month; month and city filters prune folders and files."""
    folders = current_folders(spark, table)
    if not folders and not published_versions(spark, table):
        raise FileNotFoundError(f"no complete version under {table}")
    return read_folders(spark, table, folders).select(*STORED_SCHEMA.names)


STORE_ORDERS_BY_MONTH_SQL = (
    "SELECT " + ", ".join(ORDER_COLUMNS) + ", strftime(order_date, '%Y-%m') AS month FROM delivery_orders"
)
