"""Read the stored Parquet tables of a data folder.

Each table lives at ``<folder>/<name>.parquet``.  Reads are lazy, so later
projections and filters are pruned and pushed into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courierlens.schema import CITY_DIM_SCHEMA, CSV_LINES_SCHEMA, ORDER_COLUMNS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The stored order table: 20 extract columns plus source_file and loaded_at."""
    return read_table(spark, folder, "delivery_orders").select(*ORDER_COLUMNS)


def read_city_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The city lookup (city, region, tier)."""
    return read_table(spark, folder, "city_dim").select(*CITY_DIM_SCHEMA.names)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of arrived order files: source_file, line_no, line, file_arrived_at."""
    return read_table(spark, folder, "order_csv_lines").select(*CSV_LINES_SCHEMA.names)
