"""Physical plans and laws: pushdown, broadcast, one scan, no Python, sums that add up."""

from pyspark.sql import functions as F

from courierlens import jobs
from courierlens.plans import distribution, kpis, rca
from courierlens.sources.tables import read_city_dim, read_orders


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_columns_are_pruned(spark, sf001):
    p = plan(kpis.peak_hour_volume(read_orders(spark, sf001)))
    schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    assert "order_time" in schema and "city" not in schema and "order_id" not in schema


def test_segments_scan_once(spark, sf001):
    p = plan(rca.rca_cancellations_by_segment(read_orders(spark, sf001)))
    tree = rca.rca_cancellations_by_segment(read_orders(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert tree.count("FileScan parquet") == 1 and "Expand" in p


def test_no_python_in_reports(spark, sf001):
    for name in ["headline_kpis", "monthly_trend", "city_performance_all_cities", "cancellation_reasons",
                 "delay_drivers", "standardize_city_names", "validate_orders", "exact_delivery_time_quantiles"]:
        p = plan(getattr(jobs, name)(spark, sf001))
        assert "Python" not in p and "ArrowEval" not in p, name


def test_top_partners_limits_before_shuffle(spark, sf001):
    p = plan(kpis.top_partners_per_city(read_orders(spark, sf001)))
    assert "WindowGroupLimit" in p


def test_latest_rows_are_sorted_only_after_the_shuffle(spark, sf001):
    tree = jobs.dedupe_latest_orders(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert tree.count("Exchange") == 1
    after, before = tree.split("Exchange")
    assert "Sort" in after and "Sort" not in before


def test_group_totals_add_up(spark, odd):
    orders = read_orders(spark, odd)
    total = kpis.headline_kpis(orders).first().total_orders
    assert total == orders.count()
    for df in (kpis.monthly_trend(orders), kpis.peak_hour_volume(orders), kpis.status_summary(orders),
               rca.cancellation_by_traffic(orders), kpis.order_counts_by_city_month(orders)):
        assert df.agg(F.sum("total_orders")).first()[0] == total
    seg = rca.rca_cancellations_by_segment(orders).groupBy("dimension").agg(F.sum("total_orders").alias("t"))
    assert {r.t for r in seg.collect()} == {total}
    cube = rca.segment_cube(orders)
    assert cube.where("grouping_id = 7").first().total_orders == total
    roll = kpis.region_rollup(orders, read_city_dim(spark, odd))
    regions = roll.where("level = 'region'").agg(F.sum("total_orders")).first()[0]
    assert roll.where("level = 'all'").first().total_orders == regions
    cancelled = orders.where("order_status = 'Cancelled'").count()
    assert rca.reason_by_traffic(orders).agg(F.sum("occurrences")).first()[0] == cancelled


def test_results_ignore_partitioning(spark, sf001):
    orders = read_orders(spark, sf001)
    a = rca.cancellation_reasons(orders, "rows").collect()
    b = rca.cancellation_reasons(orders.repartition(13), "rows").collect()
    assert a == b
    a = kpis.partner_scorecard(orders).collect()
    b = kpis.partner_scorecard(orders.repartition(5, "city")).collect()
    assert a == b


def test_approximations_within_bounds(spark, odd):
    orders = read_orders(spark, odd)
    exact = {r.city: r for r in distribution.exact_delivery_time_quantiles(orders).collect()}
    approx = {r.city: r for r in distribution.approx_delivery_time_quantiles(orders).collect()}
    assert set(exact) == set(approx)
    delivered = orders.where("order_status = 'Delivered' AND delivery_time_min IS NOT NULL")
    values = {}
    for r in delivered.select("city", "delivery_time_min").collect():
        values.setdefault(r.city, []).append(r.delivery_time_min)
    for city, row in approx.items():
        vs = values[city]
        n = len(vs)
        assert row.n == exact[city].n == n
        for q, v in ((0.5, row.p50_min), (0.9, row.p90_min)):
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * n
    exact_partners = (
        orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("delivery_person_id").alias("n")).collect()
    )
    est = {r.month: r.partners for r in distribution.approx_distinct_partners_by_month(orders).collect()}
    for r in exact_partners:
        assert abs(est[r.month] - r.n) <= 0.05 * r.n
