"""Streamed reports equal a batch run over the same rows, also when the stream stops in between."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from courierlens.plans import bundle, rca
from courierlens.schema import CSV_LINES_SCHEMA, EXTRACT_COLUMNS, ORDER_COLUMNS
from courierlens.sources import paths
from courierlens.sources.csv_lines import good_rows, judge_lines
from courierlens.sources.sinks import CSV_READ_OPTIONS
from courierlens.streaming import refresh
from courierlens.streaming.common import csv_line_stream, order_row_stream, read_report
from courierlens.streaming.dedup import read_arrivals, stream_dedup_orders
from courierlens.streaming.reports import stream_festival_effect, stream_hourly_arrivals
from tests.fixtures import cancelled, city_dim_df, order, orders_df


def test_festival_effect_counts_each_day_once_across_a_restart(spark, scratch):
    feast, plain = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    arrivals = [
        [order(0, order_date=feast, festival="Yes"), cancelled(1, order_date=feast, festival="Yes"),
         order(2, order_date=plain, festival="No"), order(3, order_date=None, festival="No")],
        # Both days arrive again, with a new one, one before 1970 and a missing festival value.
        [order(4, order_date=feast, festival="Yes"), order(5, order_date=plain, festival="No"),
         order(6, order_date=dt.date(2026, 3, 3), festival="No"), order(7, order_date=dt.date(1969, 12, 31), festival="No"),
         order(8, order_date=None, festival=None), order(9, order_date=None, festival="N")],
    ]
    inbox, received = f"{scratch}/inbox", []
    for rows in arrivals:
        received += rows
        orders_df(spark, rows).coalesce(1).write.mode("append").parquet(inbox)
        stream_festival_effect(order_row_stream(spark, inbox), f"{scratch}/out", f"{scratch}/cp").awaitTermination()
        got = read_report(spark, f"{scratch}/out").collect()
        assert sorted(map(str, got)) == sorted(map(str, rca.festival_effect(orders_df(spark, received)).collect()))
    found = {r["festival"]: (r["total_orders"], r["avg_orders_per_day"], r["cancellation_rate_pct"]) for r in got}
    assert found["Yes"] == (3, 3.0, 33.33) and found["No"][:2] == (5, 1.7)


def test_a_report_reads_each_arrival_once(spark, scratch):
    orders_df(spark, [order(n) for n in range(7)]).coalesce(1).write.parquet(f"{scratch}/inbox")
    query = stream_hourly_arrivals(order_row_stream(spark, f"{scratch}/inbox"), f"{scratch}/out", f"{scratch}/cp")
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 7
    assert [r["rows"] for r in read_report(spark, f"{scratch}/out").collect()] == [7]


def test_first_arrivals_are_emitted_once_without_keeping_rows_as_state(spark, scratch):
    early, late = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    arrivals = [
        [order(0, loaded_at=late, city="Belmora"), order(0, loaded_at=early, source_file="b"),
         order(0, loaded_at=early, source_file="a", city="Corvanth"), order(1, loaded_at=late),
         order(order_id=None, loaded_at=late)],
        # An earlier version that comes later, two repeats, one of them without an id, and a new order.
        [order(0, loaded_at=dt.datetime(2026, 2, 1)), order(1, loaded_at=late), order(2, loaded_at=late),
         order(order_id=None, loaded_at=late)],
    ]
    for rows in arrivals:
        orders_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        query = stream_dedup_orders(order_row_stream(spark, f"{scratch}/inbox"), f"{scratch}/out", f"{scratch}/cp")
        query.awaitTermination()
        assert not any(progress["stateOperators"] for progress in query.recentProgress)
    got = sorted((r["order_id"] or "", r["city"], r["loaded_at"]) for r in read_arrivals(spark, f"{scratch}/out").collect())
    assert got == [("", "Arvapur", late), ("ORD100000", "Corvanth", early), ("ORD100001", "Arvapur", late), ("ORD100002", "Arvapur", late)]


def _arrived_file(spark, name: str, statuses: list[str]):
    """Lines of a made-up order file with one order per status, and one line that is no order."""
    lines = [",".join(EXTRACT_COLUMNS)]
    for at, status in enumerate(statuses):
        end = "Cancelled,Traffic Delay," if status == "Cancelled" else f"{status},,25.0"
        lines.append(f"{name}{at},P1,30,4.5,Belmora,2026-04-0{at + 1},12:00:00,Sunny,Jam,1,Meal,scooter,{at},No,5.00,80.00,UPI,{end}")
    lines.append("no order")
    arrived = dt.datetime(2026, 4, 9)
    return spark.createDataFrame([(f"inbox/{name}.csv", n + 1, line, arrived) for n, line in enumerate(lines)], CSV_LINES_SCHEMA)


def test_refresh_that_breaks_off_counts_every_file_once(spark, scratch, monkeypatch):
    stored = orders_df(spark, [order(0), cancelled(1), order(2, city="Corvanth")])
    cities = city_dim_df(spark)
    inbox, out, state = f"{scratch}/inbox", f"{scratch}/reports", f"{scratch}/state"

    def run():
        refresh.refresh_reports(
            spark, csv_line_stream(spark, inbox), stored, cities, out, state, f"{scratch}/bad", f"{scratch}/cp"
        ).awaitTermination()

    first = _arrived_file(spark, "A", ["Delivered", "Cancelled"])
    second = _arrived_file(spark, "B", ["Cancelled", "Cancelled", "Delivered"])
    first.coalesce(1).write.mode("append").parquet(inbox)
    run()
    second.coalesce(1).write.mode("append").parquet(inbox)

    def break_off(*_):
        raise OSError("made up: the disk is gone")

    # The second batch stops after its state was written, before its reports were.
    with monkeypatch.context() as patched:
        patched.setattr(refresh, "write_tables", break_off)
        with pytest.raises(StreamingQueryException):
            run()
    run()

    arrived = good_rows(judge_lines(first.unionByName(second))).select(*ORDER_COLUMNS)
    assert arrived.count() == 5
    received = stored.unionByName(arrived)
    cells = spark.read.parquet(paths.newest_version(spark, f"{state}/batch={1:012d}"))
    assert sorted(map(str, cells.collect())) == sorted(map(str, bundle.report_cells(received).collect()))
    folder = paths.newest_version(spark, out)
    expected = bundle.report_bundle(received, cities)
    for name in ("headline_kpis", "city_performance", "cancellation_reasons"):
        saved = spark.read.schema(expected[name].schema).options(**CSV_READ_OPTIONS).csv(f"{folder}/{name}")
        assert list(map(str, saved.collect())) == list(map(str, expected[name].collect()))
