"""The saved report bundle and the dashboard tables.

All seven saved reports are finished from one table of additive cells: every
order row is expanded into one (grouping, key) row per report grouping it
belongs to, and a single aggregate sums the shared measures per cell.  The
bundle therefore costs one scan of the order table and one small shuffle,
and the same cells, summed over arriving batches, keep the bundle current
in the streaming refresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens.functions.columns import empty_to_null, hour_of_day, month_key
from courierlens.functions.measures import ADDITIVE_MEASURES, order_measures
from courierlens.operators.windows import running_total
from courierlens.plans import kpis, rca
from courierlens.schema import CANCELLED, DELIVERED
from courierlens.sources import paths
from courierlens.sources.sinks import write_single_csv

SEGMENTS = rca.SEGMENT_DIMENSIONS
CELL_KEYS = ["grouping", "k1", "k2"]


def report_cells(orders: DataFrame, with_stacks: bool = False) -> DataFrame:
    """Additive measures per (grouping, k1, k2) for every saved report's grouping.

    ``with_stacks`` adds the multiple_deliveries values over all orders, which
    the dashboard's delay table uses as its domain.
    """
    status = F.col("order_status")
    none = F.lit(None).cast("string")

    def cell(grouping: str, k1, k2=none):
        return F.struct(F.lit(grouping).alias("grouping"), k1.alias("k1"), k2.alias("k2"))

    cells = [
        cell("headline", none),
        cell("month", month_key()),
        cell("city", F.col("city")),
        cell("hour", hour_of_day().cast("string")),
        *[cell("segment", F.lit(d), F.col(d)) for d in SEGMENTS],
        F.when(status == F.lit(CANCELLED), cell("reason", empty_to_null("cancellation_reason"))),
        F.when(
            status == F.lit(DELIVERED),
            cell("delay", F.col("road_traffic_density"), F.col("multiple_deliveries").cast("string")),
        ),
    ]
    if with_stacks:
        cells.append(cell("stack", none, F.col("multiple_deliveries").cast("string")))
    expanded = orders.select(
        "order_status",
        "order_value_inr",
        "delivery_time_min",
        F.inline(F.array_compact(F.array(*cells))),
    )
    return expanded.groupBy(*CELL_KEYS).agg(*order_measures())


def merge_cells(cells: DataFrame) -> DataFrame:
    """Sum cell tables that were computed over separate sets of order rows."""
    # Sums keep their type: it would widen with each merge, and a quotient of wide
    # decimals has too few decimals to round from.
    types = dict(cells.dtypes)
    return cells.groupBy(*CELL_KEYS).agg(*[F.sum(c).cast(types[c]).alias(c) for c in ADDITIVE_MEASURES])


def _grouping(cells: DataFrame, name: str) -> DataFrame:
    return cells.where(F.col("grouping") == F.lit(name))


def _headline(cells: DataFrame) -> DataFrame:
    return kpis.finish_headline(
        _grouping(cells, "headline").agg(*[F.sum(c).alias(c) for c in ADDITIVE_MEASURES])
    )


def _months(cells: DataFrame) -> DataFrame:
    return _grouping(cells, "month").select(F.col("k1").alias("month"), *ADDITIVE_MEASURES)


def _cities(cells: DataFrame) -> DataFrame:
    return _grouping(cells, "city").select(F.col("k1").alias("city"), *ADDITIVE_MEASURES)


def _segments(cells: DataFrame) -> DataFrame:
    return _grouping(cells, "segment").select(
        F.col("k1").alias("dimension"), F.col("k2").alias("segment_value"), *ADDITIVE_MEASURES
    )


def _reasons(cells: DataFrame) -> DataFrame:
    return _grouping(cells, "reason").select(
        F.col("k1").alias("cancellation_reason"), F.col("total_orders").alias("occurrences")
    )


def _delays(cells: DataFrame, *groupings: str) -> DataFrame:
    return cells.where(F.col("grouping").isin("delay", *groupings)).select(
        F.col("k1").alias("road_traffic_density"),
        F.col("k2").cast("smallint").alias("multiple_deliveries"),
        "delivered_orders",
        "time_sum",
        "time_count",
    )


def finish_bundle(cells: DataFrame, city_dim: DataFrame) -> dict[str, DataFrame]:
    """The seven saved reports, with their saved column names, from report cells."""
    headline = _headline(cells)
    monthly = kpis.finish_monthly(_months(cells)).drop("revenue_change_vs_prev_month")
    city = kpis.finish_city_performance(_cities(cells), city_dim, "inner").drop("tier")
    segments = rca.finish_segments(_segments(cells))
    reasons = rca.finish_reasons(_reasons(cells), "rounded")
    delay = rca.finish_delay(_delays(cells), rca.DELAY_KEYS, "rounded")
    hours = kpis.finish_peak_hour(
        _grouping(cells, "hour").select(F.col("k1").cast("int").alias("order_hour"), *ADDITIVE_MEASURES)
    )
    return {
        "headline_kpis": headline,
        "monthly_trend": monthly,
        "city_performance": city,
        "rca_cancellations_by_segment": segments,
        "cancellation_reasons": reasons,
        "delay_drivers": delay,
        "peak_hour_volume": hours,
    }


def report_bundle(orders: DataFrame, city_dim: DataFrame) -> dict[str, DataFrame]:
    return finish_bundle(report_cells(orders), city_dim)


def write_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "csv") -> list[tuple[str, int]]:
    """Materialise every table, then write each to its own sub-folder of the new ``folder``.

    The folder is marked as complete only after the last write, so readers that look
    for the newest complete version see all tables of one run or none.
    """
    cached = {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in tables.items()}
    try:
        # One job computes (and caches) every table and returns its row count.
        tallies = [
            df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
            for name, df in cached.items()
        ]
        by_name = {r["name"]: r["rows"] for r in reduce(DataFrame.unionByName, tallies).collect()}
        counts = [(name, by_name[name]) for name in cached]
        for name, df in cached.items():
            path = f"{folder}/{name}"
            if fmt == "csv":
                write_single_csv(df, path)
            else:
                df.coalesce(1).write.parquet(path)
        paths.mark_complete(df.sparkSession, folder)
        return counts
    finally:
        for df in cached.values():
            df.unpersist()


def write_report_bundle(orders: DataFrame, city_dim: DataFrame, out_dir: str) -> DataFrame:
    """Save the seven reports as a new version under ``out_dir``, one single-file CSV folder each.

    Returns one (report, rows) row per written report.
    """
    cells = report_cells(orders).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = write_tables(finish_bundle(cells, city_dim), paths.new_version(out_dir), "csv")
    finally:
        cells.unpersist()
    return orders.sparkSession.createDataFrame(counts, "report string, rows bigint")


# ---------------------------------------------------------------- dashboard


def finish_dashboard_series(
    months: DataFrame, cities: DataFrame, blocks: DataFrame, reasons: DataFrame
) -> DataFrame:
    """The four plotted series as one long (chart, position, category, value) table.

    Inputs are the finished monthly trend, city performance over all cities,
    segment blocks and the reason Pareto.
    """
    months = months.select(
        F.lit("orders_by_month").alias("chart"),
        F.col("month").alias("category"),
        F.col("total_orders").cast("double").alias("value"),
        F.col("month").isNull().cast("int").alias("_o1"),
        F.col("month").alias("_o2"),
        F.lit(0).cast("bigint").alias("_o3"),
    )
    cities = cities.select(
        F.lit("revenue_by_city").alias("chart"),
        F.col("city").alias("category"),
        F.col("revenue_inr").cast("double").alias("value"),
        F.col("city").isNull().cast("int").alias("_o1"),
        F.col("city").alias("_o2"),
        F.lit(0).cast("bigint").alias("_o3"),
    )
    traffic = blocks.where(F.col("dimension") == "road_traffic_density").select(
        F.lit("rate_by_traffic").alias("chart"),
        F.col("segment_value").alias("category"),
        F.col("cancellation_rate_pct").cast("double").alias("value"),
        F.lit(0).alias("_o1"),
        F.lit(None).cast("string").alias("_o2"),
        F.col("position").cast("bigint").alias("_o3"),
    )
    reasons = reasons.select(
        F.lit("cancellations_by_reason").alias("chart"),
        F.col("cancellation_reason").alias("category"),
        F.col("occurrences").cast("double").alias("value"),
        F.col("cancellation_reason").isNull().cast("int").alias("_o1"),
        F.col("cancellation_reason").alias("_o2"),
        (-F.col("occurrences")).alias("_o3"),
    )
    # Free-text reasons grow with the orders, so they are numbered by ranges; the others are few.
    order = ["_o3", "_o1", "_o2"]
    few = months.unionByName(cities).unionByName(traffic)
    few = few.withColumn("position", F.row_number().over(Window.partitionBy("chart").orderBy(*order)))
    series = few.unionByName(running_total(reasons, F.lit(1), [F.col(c) for c in order], "position"))
    chart_order = F.array_position(
        F.array(*[F.lit(c) for c in ["orders_by_month", "revenue_by_city", "rate_by_traffic", "cancellations_by_reason"]]),
        F.col("chart"),
    )
    return series.select(
        "chart", F.col("position").cast("int").alias("position"), "category", "value", chart_order.alias("_c")
    ).orderBy("_c", "position").drop("_c")


def _block_segments(cells: DataFrame) -> DataFrame:
    return _segments(cells).where(F.col("dimension").isin(*rca.BLOCK_DOMAINS))


def _series_from_cells(cells: DataFrame, city_dim: DataFrame) -> DataFrame:
    return finish_dashboard_series(
        kpis.finish_monthly(_months(cells)),
        kpis.finish_city_performance(_cities(cells), city_dim, "left"),
        rca.finish_segment_blocks(_block_segments(cells)),
        rca.finish_reasons(_reasons(cells), "peers"),
    )


def dashboard_series(orders: DataFrame, city_dim: DataFrame) -> DataFrame:
    """The four plotted series as one long table, from one scan of the orders.

    The report cells are checkpointed, since each series reads them.
    """
    return _series_from_cells(report_cells(orders).checkpoint(), city_dim)


def finish_dashboard_tables(cells: DataFrame, city_dim: DataFrame) -> dict[str, DataFrame]:
    """The data behind every dashboard sheet and chart, from ``report_cells(..., with_stacks=True)``."""
    # A stack cell has no traffic level: it only names its stacking value.
    delay = rca.finish_complete_delay_domain(_delays(cells, "stack"))
    return {
        "kpi_cards": kpis.finish_kpi_cards(_headline(cells)),
        "monthly_trend": kpis.finish_monthly(_months(cells)),
        "city_performance_all_cities": kpis.finish_city_performance(_cities(cells), city_dim, "left"),
        "rca_segment_blocks": rca.finish_segment_blocks(_block_segments(cells)),
        "cancellation_reasons_rows": rca.finish_reasons(_reasons(cells), "rows"),
        "complete_delay_domain": delay.where(F.col("delivered_orders") > 0),
        "dashboard_series": _series_from_cells(cells, city_dim),
    }


def dashboard_tables(orders: DataFrame, city_dim: DataFrame) -> dict[str, DataFrame]:
    """The data behind every dashboard sheet and chart, by table name (one scan of the orders)."""
    return finish_dashboard_tables(report_cells(orders, with_stacks=True), city_dim)


def build_dashboard_tables(orders: DataFrame, city_dim: DataFrame, out_dir: str) -> DataFrame:
    """Write each dashboard table as Parquet in a new version under ``out_dir``; (table_name, rows) rows.

    All seven tables are finished from one persisted table of report cells,
    so the orders are scanned and shuffled once.
    """
    cells = report_cells(orders, with_stacks=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = write_tables(finish_dashboard_tables(cells, city_dim), paths.new_version(out_dir), "parquet")
    finally:
        cells.unpersist()
    return orders.sparkSession.createDataFrame(counts, "table_name string, rows bigint")


# The seven saved reports, as SQL over the same views, for counting their rows.
_BUNDLE_SQL = {
    "headline_kpis": kpis.HEADLINE_KPIS_SQL,
    "monthly_trend": kpis.MONTHLY_TREND_SQL,
    "city_performance": kpis.CITY_PERFORMANCE_SQL,
    "rca_cancellations_by_segment": rca.RCA_CANCELLATIONS_BY_SEGMENT_SQL,
    "cancellation_reasons": rca.CANCELLATION_REASONS_ROUNDED_SQL,
    "delay_drivers": rca.DELAY_DRIVERS_ROUNDED_SQL,
    "peak_hour_volume": kpis.PEAK_HOUR_VOLUME_SQL,
}

WRITE_REPORT_BUNDLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*)::BIGINT AS rows FROM ({sql})" for name, sql in _BUNDLE_SQL.items()
)

DASHBOARD_SERIES_SQL = f"""
WITH m AS ({kpis.MONTHLY_TREND_SQL}),
c AS ({kpis.CITY_PERFORMANCE_ALL_CITIES_SQL}),
b AS ({rca.RCA_SEGMENT_BLOCKS_SQL}),
r AS ({rca.CANCELLATION_REASONS_SQL}),
s AS (
  SELECT 1 AS o, 'orders_by_month' AS chart, row_number() OVER (ORDER BY month NULLS LAST) AS position,
         month AS category, total_orders::DOUBLE AS value FROM m
  UNION ALL SELECT 2, 'revenue_by_city', row_number() OVER (ORDER BY city NULLS LAST), city, revenue_inr::DOUBLE FROM c
  UNION ALL SELECT 3, 'rate_by_traffic', position, segment_value, cancellation_rate_pct FROM b
            WHERE dimension = 'road_traffic_density'
  UNION ALL SELECT 4, 'cancellations_by_reason',
            row_number() OVER (ORDER BY occurrences DESC, cancellation_reason NULLS LAST),
            cancellation_reason, occurrences::DOUBLE FROM r)
SELECT chart, position::INTEGER AS position, category, value FROM s ORDER BY o, position
"""

BUILD_DASHBOARD_TABLES_SQL = f"""
SELECT 'kpi_cards' AS table_name, count(*)::BIGINT AS rows FROM ({kpis.KPI_CARDS_SQL})
UNION ALL SELECT 'monthly_trend', count(*) FROM ({kpis.MONTHLY_TREND_SQL})
UNION ALL SELECT 'city_performance_all_cities', count(*) FROM ({kpis.CITY_PERFORMANCE_ALL_CITIES_SQL})
UNION ALL SELECT 'rca_segment_blocks', count(*) FROM ({rca.RCA_SEGMENT_BLOCKS_SQL})
UNION ALL SELECT 'cancellation_reasons_rows', count(*) FROM ({rca.CANCELLATION_REASONS_ROWS_SQL})
UNION ALL SELECT 'complete_delay_domain', count(*) FROM ({rca.COMPLETE_DELAY_DOMAIN_SQL}) WHERE delivered_orders > 0
UNION ALL SELECT 'dashboard_series', count(*) FROM ({DASHBOARD_SERIES_SQL})
"""
