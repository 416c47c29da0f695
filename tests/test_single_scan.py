"""Reports that read the orders once, running totals over many ties, and city spellings."""

from decimal import Decimal

from pyspark.sql import functions as F

from courierlens.operators.windows import running_share
from courierlens.plans import rca
from courierlens.sources.tables import read_orders
from tests.fixtures import cancelled, order, orders_df


def test_domain_reports_scan_the_orders_once(spark, sf001):
    for report in (rca.rca_segment_blocks, rca.complete_delay_domain):
        tree = report(read_orders(spark, sf001))._jdf.queryExecution().executedPlan().toString()
        assert tree.count("FileScan parquet") == 1, report.__name__


def test_running_share_over_many_tied_groups(spark):
    groups = spark.range(1000).select(F.lit(1).cast("bigint").alias("n"), F.format_string("%04d", "id").alias("k"))
    got = running_share(groups, "n", "k", "rows").orderBy("k").collect()
    assert [r.cumulative_pct for r in got[:3]] == [0.1, 0.2, 0.3]
    assert [r.cumulative_pct for r in got] == [float(Decimal(i) / 10) for i in range(1, 1001)]


def test_listed_values_can_be_chosen(spark):
    orders = orders_df(spark, [order(0), cancelled(1, city="Belmora"), order(2, city="Corvanth")])
    got = rca.rca_segment_blocks(orders, {"city": ["Belmora", "Nowhere"], "festival": None}).collect()
    assert [tuple(r) for r in got] == [
        ("city", 1, "Belmora", 1, 1, 100.0),
        ("city", 2, "Nowhere", 0, 0, None),
        ("festival", 1, "No", 3, 1, 33.33),
    ]


def test_delay_domain_lists_stacks_that_only_cancelled_orders_have(spark):
    orders = orders_df(spark, [order(0), cancelled(1, multiple_deliveries=3)])
    got = [tuple(r) for r in rca.complete_delay_domain(orders, ["Low", "Jam"]).collect()]
    assert got == [("Low", 0, 1, 30.0), ("Low", 3, 0, None), ("Jam", 0, 0, None), ("Jam", 3, 0, None)]
