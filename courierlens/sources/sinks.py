"""Writers and readers of the CSV extract and of report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierlens.schema import EXTRACT_COLUMNS, EXTRACT_SCHEMA

# CSV dialect of the order extract: header line, comma separator, double quotes
# with doubled inner quotes, NULL as an empty field, ISO dates.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}
# Written empty text is a quoted empty field.  On read, a quoted empty field
# comes back as a marker that is turned into empty text, while an unquoted
# empty field stays NULL.
CSV_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EMPTY_MARKER = "\u0001"
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_orders_csv(orders: DataFrame, path: str) -> None:
    """Write the 20 extract columns as CSV with a header, ordered by date, time and id.

    The global sort is a range-partitioned sort, so part files are in order
    and each is sorted.  NULL is an empty field and empty text is written as
    a quoted empty field, so both read back as they were.  ``path`` must be new.
    """
    order = [F.col(c).asc_nulls_last() for c in ("order_date", "order_time", "order_id")]
    orders.select(*EXTRACT_COLUMNS).orderBy(*order).write.options(
        **CSV_WRITE_OPTIONS
    ).csv(path)


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an order extract written as CSV with a header, with its declared types.

    Quoted text may hold line breaks, so each part file is read by one task.
    ``FAILFAST`` turns a value that does not convert into an error instead
    of a silent NULL.
    """
    raw = (
        spark.read.schema(EXTRACT_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .csv(path)
    )
    strings = {f.name for f in EXTRACT_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    return raw.select(
        *[
            F.when(F.col(c) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(c)).alias(c)
            if c in strings
            else F.col(c)
            for c in EXTRACT_COLUMNS
        ]
    )


def write_single_csv(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """Write a small report as one CSV file, header included, in the new folder ``path``."""
    out = df.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.options(**CSV_WRITE_OPTIONS).csv(path)


EXPORT_ORDERS_CSV_SQL = "SELECT " + ", ".join(EXTRACT_COLUMNS) + " FROM delivery_orders"
