"""Version history and the clean order table on hand-built rows, all made up for the tests."""

import datetime as dt
from decimal import Decimal
from courierlens.plans import cleaning, history, ingest, kpis
from courierlens.schema import ORDER_COLUMNS
from courierlens.sources import order_table
from courierlens.sources.csv_lines import good_rows, judge_lines
from courierlens.sources.tables import read_csv_lines, read_orders
from tests.fixtures import BASE, city_dim_df, order, orders_df

FIRST = dt.datetime(2026, 3, 1, 18)
LATER = dt.datetime(2026, 3, 5, 9)
LAST = dt.datetime(2026, 3, 9, 9)


def arrived_df(spark, rows):
    """Rows of order files: (line number, order row)."""
    schema = orders_df(spark, []).schema.add("line_no", "long")
    return spark.createDataFrame([(*row, line) for line, row in rows], schema)


def test_versions_of_an_order(spark):
    stored = orders_df(
        spark,
        [
            order(0, loaded_at=FIRST), order(0, loaded_at=FIRST),
            order(0, loaded_at=LATER, city=None, distance_km=Decimal("5.00")),
            order(1, loaded_at=FIRST, source_file="b"), order(1, loaded_at=FIRST, source_file="a", city="Lost"),
            order(2, order_id=None),
        ],
    )
    arrived = arrived_df(
        spark,
        [
            (7, order(0, loaded_at=LAST, city="", order_status="Cancelled")), (6, order(0, loaded_at=LAST, city="Lost")),
            (2, order(1, loaded_at=FIRST, source_file="b", payment_type="Card")),
        ],
    )
    found = history.order_version_history(stored, arrived).orderBy("order_id", "version")
    columns = ["order_id", "version", "valid_from", "valid_to", "changed_columns", "city", "payment_type"]
    assert [tuple(r) for r in found.select(columns).collect()] == [
        ("ORD100000", 1, FIRST, LATER, None, "Arvapur", "UPI"),
        ("ORD100000", 2, LATER, LAST, ["city"], None, "UPI"),
        ("ORD100000", 3, LAST, None, ["city", "order_status"], "", "UPI"),
        ("ORD100001", 1, FIRST, None, None, "Arvapur", "Card"),
    ]
    past = history.orders_as_of(found, LATER)
    assert past.columns == ORDER_COLUMNS
    assert sorted((r.order_id, r.city) for r in past.collect()) == [("ORD100000", None), ("ORD100001", "Arvapur")]
    assert history.orders_as_of(found, FIRST - dt.timedelta(seconds=1)).count() == 0


def test_past_reports_can_be_recomputed(spark, odd):
    stored, arrived = read_orders(spark, odd), good_rows(judge_lines(read_csv_lines(spark, odd)))
    found = history.order_version_history(stored, arrived)
    keys = ["order_id", "loaded_at", "source_file"]
    last = found.where("valid_to IS NULL").withColumnRenamed("valid_from", "loaded_at").select(keys)
    merged = ingest.merge_latest(stored, arrived).select(keys)
    assert last.exceptAll(merged).count() == merged.exceptAll(last).count() == 0
    moment = dt.datetime(2026, 2, 1)
    then = ingest.merge_latest(stored.where(stored.loaded_at <= moment), arrived.where(arrived.loaded_at <= moment))
    counts = [r.total_orders for r in kpis.headline_kpis(then).collect()]
    assert counts == [r.total_orders for r in kpis.headline_kpis(history.orders_as_of(found, moment)).collect()]


def test_clean_table_of_repaired_rows(spark, scratch):
    good = order(0, city=" ARVAPUR ", weather_conditions="sunny ", road_traffic_density="JAM", festival="yes", cancellation_reason="")
    rows = [
        good,
        # A later correction without a usable status leaves the version above in place.
        order(0, loaded_at=LATER, order_status="returned"),
        order(1, city="Elsewhere"), order(2, order_time=""), order(3, order_id=""), order(4, order_id="ORD123-RETRY0789"),
        order(5, delivery_person_age=300, festival="N"), order(6, weather_conditions="Hail"),
    ]
    arrived = arrived_df(spark, [(2, order(6, loaded_at=LATER, weather_conditions="FOG"))])
    cleaning.build_clean_orders(orders_df(spark, rows), arrived, city_dim_df(spark), f"{scratch}/orders", f"{scratch}/rejected")
    clean = order_table.read_stored_orders(spark, f"{scratch}/orders").select(*ORDER_COLUMNS)
    found = {r.order_id: r for r in clean.collect()}
    assert sorted(found) == ["ORD100000", "ORD100001", "ORD100006"]
    repaired = {"city": "Arvapur", "weather_conditions": "Sunny", "road_traffic_density": "Jam", "festival": "Yes"}
    assert found["ORD100000"].asDict() == BASE | {"order_id": "ORD100000"} | repaired
    assert found["ORD100001"].city == "Elsewhere" and found["ORD100006"].weather_conditions == "Fog"
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert sorted((r.order_id or "", [tuple(b) for b in r.broken]) for r in rejected) == [
        ("", [("required", "order_id")]),
        ("ORD100000", [("domain", "order_status")]),
        ("ORD100002", [("required", "order_time")]),
        ("ORD100005", [("domain", "festival"), ("range", "delivery_person_age")]),
        ("ORD123-RETRY0789", [("length", "order_id")]),
    ]


def test_empty_tables(spark, scratch):
    none, no_lines = orders_df(spark, []), arrived_df(spark, [])
    assert history.order_version_history(none, no_lines).count() == 0
    cleaning.build_clean_orders(none, no_lines, city_dim_df(spark), f"{scratch}/orders", f"{scratch}/rejected")
    assert order_table.read_stored_orders(spark, f"{scratch}/orders").count() == 0
