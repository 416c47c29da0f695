"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads ``delivery_orders``, ``city_dim`` and ``order_csv_lines`` from
``<folder>/<name>.parquet`` and returns the result as a lazy DataFrame.
Jobs that write (stored tables, CSV extracts, report bundles) write under a
work folder taken from the session's ``spark.checkpoint.dir`` and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierlens.plans import (
    bundle,
    cleaning,
    distribution,
    fleet,
    forecast,
    history,
    hotspots,
    ingest,
    kpis,
    operations,
    outliers,
    quality,
    quotes,
    rate_changes,
    rca,
    resent_files,
    scoring,
)
from courierlens.schema import ORDER_COLUMNS
from courierlens.sources import order_table, paths, sinks
from courierlens.sources.csv_lines import good_rows, judge_lines
from courierlens.sources.city_dim import load_city_dim as check_and_load_city_dim
from courierlens.sources.tables import read_city_dim, read_csv_lines, read_orders


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.headline_kpis(read_orders(spark, folder))


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_cards(read_orders(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_trend(read_orders(spark, folder))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_trend(read_orders(spark, folder))


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.weekly_trend(read_orders(spark, folder))


def city_performance(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.city_performance(read_orders(spark, folder), read_city_dim(spark, folder))


def city_performance_all_cities(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.city_performance_all_cities(read_orders(spark, folder), read_city_dim(spark, folder))


def city_month_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.city_month_scorecard(read_orders(spark, folder))


def region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.region_rollup(read_orders(spark, folder), read_city_dim(spark, folder))


def city_revenue_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.city_revenue_rank_by_month(read_orders(spark, folder))


def revenue_pareto_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_pareto_by_city(read_orders(spark, folder))


def order_counts_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.order_counts_by_city_month(read_orders(spark, folder))


def peak_hour_volume(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.peak_hour_volume(read_orders(spark, folder))


def hourly_load_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.hourly_load_by_city(read_orders(spark, folder))


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.status_summary(read_orders(spark, folder))


def partner_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.partner_leaderboard(read_orders(spark, folder))


def partner_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.partner_scorecard(read_orders(spark, folder))


def top_partners_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_partners_per_city(read_orders(spark, folder))


def cancellation_by_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return rca.cancellation_by_traffic(read_orders(spark, folder))


def cancellation_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    return rca.cancellation_by_weather(read_orders(spark, folder))


def city_rca(spark: SparkSession, folder: str) -> DataFrame:
    return rca.city_rca(read_orders(spark, folder))


def festival_effect(spark: SparkSession, folder: str) -> DataFrame:
    return rca.festival_effect(read_orders(spark, folder))


def festival_city_effect(spark: SparkSession, folder: str) -> DataFrame:
    return rca.festival_city_effect(read_orders(spark, folder))


def cancellation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return rca.cancellation_reasons(read_orders(spark, folder), "peers")


def cancellation_reasons_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rca.cancellation_reasons(read_orders(spark, folder), "rows")


def cancellation_reasons_rounded(spark: SparkSession, folder: str) -> DataFrame:
    return rca.cancellation_reasons(read_orders(spark, folder), "rounded")


def reason_by_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return rca.reason_by_traffic(read_orders(spark, folder))


def traffic_weather_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return rca.traffic_weather_heatmap(read_orders(spark, folder))


def delay_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return rca.delay_drivers(read_orders(spark, folder), "exact")


def delay_drivers_rounded(spark: SparkSession, folder: str) -> DataFrame:
    return rca.delay_drivers(read_orders(spark, folder), "rounded")


def delay_drivers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return rca.delay_drivers_by_city(read_orders(spark, folder))


def complete_delay_domain(spark: SparkSession, folder: str) -> DataFrame:
    return rca.complete_delay_domain(read_orders(spark, folder))


def rca_cancellations_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return rca.rca_cancellations_by_segment(read_orders(spark, folder))


def rca_segment_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return rca.rca_segment_blocks(read_orders(spark, folder))


def segment_cube(spark: SparkSession, folder: str) -> DataFrame:
    return rca.segment_cube(read_orders(spark, folder))


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.enrich_orders(read_orders(spark, folder), read_city_dim(spark, folder))


def filter_segment(spark: SparkSession, folder: str) -> DataFrame:
    return quality.filter_segment(read_orders(spark, folder))


def distinct_segment_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_segment_values(read_orders(spark, folder))


def normalize_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.normalize_orders(read_orders(spark, folder))


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_orders(read_orders(spark, folder))


def status_field_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_field_conflicts(read_orders(spark, folder))


def dedupe_latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_latest_orders(read_orders(spark, folder))


def duplicate_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_order_keys(read_orders(spark, folder))


def status_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_corrections(read_orders(spark, folder))


def unmatched_cities(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_cities(read_orders(spark, folder), read_city_dim(spark, folder))


def standardize_city_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.standardize_city_names(read_orders(spark, folder), read_city_dim(spark, folder))


def arrival_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return quality.arrival_lag_by_month(read_orders(spark, folder))


def exact_delivery_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.exact_delivery_time_quantiles(read_orders(spark, folder))


def approx_delivery_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.approx_delivery_time_quantiles(read_orders(spark, folder))


def approx_distinct_partners_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.approx_distinct_partners_by_month(read_orders(spark, folder))


def cancellation_risk(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.cancellation_risk(read_orders(spark, folder))


def reason_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.reason_propensity(read_orders(spark, folder))


def expected_delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.expected_delivery_time(read_orders(spark, folder))


def risk_band_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.risk_band_calibration(read_orders(spark, folder))


def expected_vs_actual_delay(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.expected_vs_actual_delay(read_orders(spark, folder))


def reason_mix_vs_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.reason_mix_vs_propensity(read_orders(spark, folder))


def fit_cancellation_weights(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.fit_cancellation_weights(read_orders(spark, folder))


def fit_delivery_time_weights(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.fit_delivery_time_weights(read_orders(spark, folder))


def fit_cancellation_logit(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.fit_cancellation_logit(read_orders(spark, folder))


def load_city_dim(spark: SparkSession, folder: str) -> DataFrame:
    return check_and_load_city_dim(read_city_dim(spark, folder))


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    return bundle.dashboard_series(read_orders(spark, folder), read_city_dim(spark, folder))


def file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.file_load_summary(read_csv_lines(spark, folder))


def ingest_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every arrived file into a new order table; return its rows with their line numbers."""
    table = f"{paths.run_folder(spark, 'ingest_order_files')}/orders"
    ingest.ingest_order_files(read_csv_lines(spark, folder), table)
    return ingest.read_ingested(spark, table)


def upsert_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Start a month-partitioned table from the stored orders, merge the arrived files into
    the months they touch, and return the table."""
    run = paths.run_folder(spark, "upsert_order_files")
    table = f"{run}/orders"
    ingest.create_monthly_table(read_orders(spark, folder), table)
    ingest.upsert_touched_months(table, read_csv_lines(spark, folder), f"{run}/quarantine")
    return order_table.read_stored_orders(spark, table).select(*ORDER_COLUMNS)


def upsert_order_files_versioned(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the arrived files into a new, complete version of the order table; return it."""
    run = paths.run_folder(spark, "upsert_order_files_versioned")
    ingest.upsert_order_files(
        read_orders(spark, folder), read_csv_lines(spark, folder), f"{run}/orders", f"{run}/quarantine"
    )
    return ingest.read_current_version(spark, f"{run}/orders")


def store_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{paths.run_folder(spark, 'store_orders_by_month')}/orders"
    order_table.store_orders_by_month(read_orders(spark, folder), path)
    return order_table.read_stored_orders(spark, path)


def export_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{paths.run_folder(spark, 'export_orders_csv')}/extract"
    sinks.export_orders_csv(read_orders(spark, folder), path)
    return sinks.read_orders_csv(spark, path)


def write_report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    out = f"{paths.run_folder(spark, 'write_report_bundle')}/reports"
    return bundle.write_report_bundle(read_orders(spark, folder), read_city_dim(spark, folder), out)


def build_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = f"{paths.run_folder(spark, 'build_dashboard_tables')}/dashboard"
    return bundle.build_dashboard_tables(read_orders(spark, folder), read_city_dim(spark, folder), out)


def stuck_orders_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return operations.stuck_orders_by_city(read_orders(spark, folder))


def partner_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    return operations.partner_hourly_load(read_orders(spark, folder))


def correction_impact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return operations.correction_impact_by_month(read_orders(spark, folder))


def delay_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    return rca.delay_by_distance_band(read_orders(spark, folder))


def vehicle_rca(spark: SparkSession, folder: str) -> DataFrame:
    return rca.vehicle_rca(read_orders(spark, folder))


def peak_concurrent_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.peak_concurrent_deliveries(read_orders(spark, folder))


def build_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the stored and the arrived orders into a new table; return it."""
    run = paths.run_folder(spark, "build_clean_orders")
    arrived = good_rows(judge_lines(read_csv_lines(spark, folder)))
    cleaning.build_clean_orders(
        read_orders(spark, folder), arrived, read_city_dim(spark, folder), f"{run}/orders", f"{run}/quarantine"
    )
    return order_table.read_stored_orders(spark, f"{run}/orders").select(*ORDER_COLUMNS)


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    arrived = good_rows(judge_lines(read_csv_lines(spark, folder)))
    return history.order_version_history(read_orders(spark, folder), arrived)


def cancellation_rate_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return rate_changes.cancellation_rate_drivers(read_orders(spark, folder))


def backtest_cancellation_rules(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.backtest_cancellation_rules(read_orders(spark, folder))


def forecast_city_orders(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_city_orders(read_orders(spark, folder), read_city_dim(spark, folder))


def find_cancellation_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.find_cancellation_hotspots(read_orders(spark, folder))


def partner_cancellation_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.partner_cancellation_outliers(read_orders(spark, folder))


def find_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    return resent_files.find_resent_files(read_csv_lines(spark, folder))


def quote_delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.quote_delivery_times(read_orders(spark, folder))
