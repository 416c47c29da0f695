"""Stored layouts, CSV export round trip, the report bundle and dashboard tables."""

import os

from pyspark.sql import functions as F

from courierlens.plans import bundle, kpis, rca
from courierlens.schema import EXTRACT_COLUMNS, ORDER_COLUMNS
from courierlens.sources import order_table, paths, sinks
from courierlens.sources.city_dim import LookupError_, load_city_dim
from courierlens.sources.tables import read_city_dim, read_orders
from tests.fixtures import city_dim_df
from tests.helpers import rows


def test_store_by_month_round_trip_and_overwrite(spark, odd, scratch):
    orders = read_orders(spark, odd)
    path = f"{scratch}/orders"
    order_table.store_orders_by_month(orders, path)
    order_table.store_orders_by_month(orders, path)
    back = order_table.read_stored_orders(spark, path)
    assert back.count() == orders.count()
    assert back.drop("month").exceptAll(orders.select(*ORDER_COLUMNS)).count() == 0
    folders = {d for d in os.listdir(paths.newest_version(spark, f"{path}/data")) if d.startswith("month=")}
    months = {r[0] for r in orders.select(F.date_format("order_date", "yyyy-MM")).distinct().collect()}
    assert folders == {f"month={m}" if m else "month=__HIVE_DEFAULT_PARTITION__" for m in months}
    plan = back.where((F.col("month") == "2026-03") & (F.col("city") == "Arvapur"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "PushedFilters" in plan


def test_export_round_trip(spark, odd, scratch):
    orders = read_orders(spark, odd)
    path = f"{scratch}/extract"
    sinks.export_orders_csv(orders, path)
    back = sinks.read_orders_csv(spark, path)
    original = orders.select(*EXTRACT_COLUMNS)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    with open(sorted(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))[0]) as fh:
        assert fh.readline().strip() == ",".join(EXTRACT_COLUMNS)


def test_export_order(spark, sf0001, scratch):
    orders = read_orders(spark, sf0001)
    path = f"{scratch}/extract"
    sinks.export_orders_csv(orders, path)
    files = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    keys = []
    for f in files:
        with open(os.path.join(path, f)) as fh:
            fh.readline()
            for line in fh:
                parts = line.rstrip("\n").split(",")
                keys.append((parts[5] or "9999", parts[6] or "~", parts[0]))
    assert keys == sorted(keys)


def test_bundle_equals_reports(spark, sf001, scratch):
    orders, dim = read_orders(spark, sf001), read_city_dim(spark, sf001)
    out = f"{scratch}/reports"
    counts = {r.report: r.rows for r in bundle.write_report_bundle(orders, dim, out).collect()}
    out = paths.newest_version(spark, out)
    direct = {
        "headline_kpis": kpis.headline_kpis(orders),
        "monthly_trend": kpis.monthly_trend(orders).drop("revenue_change_vs_prev_month"),
        "city_performance": kpis.city_performance(orders, dim).drop("tier"),
        "rca_cancellations_by_segment": rca.rca_cancellations_by_segment(orders),
        "cancellation_reasons": rca.cancellation_reasons(orders, "rounded"),
        "delay_drivers": rca.delay_drivers(orders, "rounded"),
        "peak_hour_volume": kpis.peak_hour_volume(orders),
    }
    assert set(counts) == set(direct)
    cells = bundle.report_bundle(orders, dim)
    for name, df in direct.items():
        assert counts[name] == df.count()
        assert rows(cells[name].collect()) == rows(df.collect()), name
        assert cells[name].columns == df.columns
        written = spark.read.options(**sinks.CSV_READ_OPTIONS).csv(f"{out}/{name}")
        assert written.columns == df.columns and written.count() == counts[name]
        assert len([f for f in os.listdir(f"{out}/{name}") if f.endswith(".csv")]) == 1


def test_dashboard_tables(spark, sf001, scratch):
    orders, dim = read_orders(spark, sf001), read_city_dim(spark, sf001)
    counts = {r.table_name: r.rows for r in bundle.build_dashboard_tables(orders, dim, f"{scratch}/d").collect()}
    assert counts["kpi_cards"] == 7
    delay = rca.complete_delay_domain(orders)
    assert counts["complete_delay_domain"] == delay.where("delivered_orders > 0").count()
    series = bundle.dashboard_series(orders, dim)
    assert counts["dashboard_series"] == series.count()
    charts = {r.chart: r.n for r in series.groupBy("chart").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert charts["rate_by_traffic"] == 4
    assert charts["orders_by_month"] == kpis.monthly_trend(orders).count()
    reasons = [r.category for r in series.where("chart = 'cancellations_by_reason'").orderBy("position").collect()]
    assert reasons == [r.cancellation_reason for r in rca.cancellation_reasons(orders).collect()]


def test_city_dim_checks(spark, sf001):
    assert load_city_dim(read_city_dim(spark, sf001)).count() == 36
    bad = [
        [("Arvapur", "South", 1), ("Arvapur", "West", 2)],
        [("Arvapur", None, 1)],
        [("A" * 31, "South", 1)],
        [("Arvapur", "South", 300)],
    ]
    for rows_ in bad:
        try:
            load_city_dim(city_dim_df(spark, rows_))
        except LookupError_:
            continue
        raise AssertionError(f"accepted {rows_}")


def test_dashboard_tables_equal_the_standalone_reports(spark, odd, scratch):
    orders, dim = read_orders(spark, odd), read_city_dim(spark, odd)
    out = f"{scratch}/d"
    bundle.build_dashboard_tables(orders, dim, out).collect()
    out = paths.newest_version(spark, out)
    standalone = {
        "kpi_cards": kpis.kpi_cards(orders),
        "monthly_trend": kpis.monthly_trend(orders),
        "city_performance_all_cities": kpis.city_performance_all_cities(orders, dim),
        "rca_segment_blocks": rca.rca_segment_blocks(orders),
        "cancellation_reasons_rows": rca.cancellation_reasons(orders, "rows"),
        "complete_delay_domain": rca.complete_delay_domain(orders).where("delivered_orders > 0"),
    }
    for name, expected in standalone.items():
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == expected.columns, name
        assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0, name
