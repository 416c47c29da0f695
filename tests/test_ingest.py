"""CSV line parsing against Python's csv module, the ingest ledger, upsert and file summaries."""

import csv
import datetime as dt
import os
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from courierlens.plans import ingest, kpis
from courierlens.schema import EXTRACT_FIELDS, ORDER_COLUMNS
from courierlens.sources import order_table, paths
from courierlens.sources.csv_lines import bad_lines, good_rows, judge_lines
from courierlens.sources.tables import read_csv_lines, read_orders
from tests.fixtures import order, orders_df

LIMITS = {"smallint": (-32768, 32767)}


def brute_force(line_no: int, line: str):
    """Expected verdict for one line, worked out with Python's csv module."""
    text = line[1:] if line.startswith("﻿") else line
    if text.endswith("\r"):
        text = text[:-1]
    if line_no == 1 or text == "":
        return "skip", None
    fields = next(csv.reader([text]))
    if len(fields) != len(EXTRACT_FIELDS):
        return "field_count", None
    values = []
    for raw, (name, dtype) in zip(fields, EXTRACT_FIELDS):
        if raw == "":
            values.append(None)
            continue
        kind = dtype.simpleString()
        try:
            if kind == "string":
                values.append(raw)
            elif kind == "date":
                if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
                    return "bad_value", None
                values.append(dt.date.fromisoformat(raw))
            elif kind == "smallint":
                if not re.fullmatch(r"[+-]?[0-9]+", raw) or not -32768 <= int(raw) <= 32767:
                    return "bad_value", None
                values.append(int(raw))
            else:
                p, s = dtype.precision, dtype.scale
                if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", raw):
                    return "bad_value", None
                v = Decimal(raw).quantize(Decimal(1).scaleb(-s))
                if len(v.as_tuple().digits) > p and v != 0:
                    return "bad_value", None
                values.append(v)
        except (ValueError, InvalidOperation):
            return "bad_value", None
    return None, tuple(values)


def test_parser_matches_python_csv(spark, sf001):
    lines = read_csv_lines(spark, sf001)
    judged = {(r.source_file, r.line_no): r for r in judge_lines(lines).collect()}
    for r in lines.collect():
        verdict, values = brute_force(r.line_no, r.line)
        key = (r.source_file, r.line_no)
        if verdict == "skip":
            assert key not in judged
            continue
        got = judged[key]
        assert got.reason == verdict, (r.line, got.reason, verdict)
        if verdict is None:
            assert tuple(got[n] for n, _ in EXTRACT_FIELDS) == values


def test_parser_odd_lines(spark):
    # Lines made up for the test: quoting, BOM, carriage return, wrong field counts.
    header = ",".join(n for n, _ in EXTRACT_FIELDS)
    good = 'ORD1,P1,30,4.5,"Arvapur",2026-03-01,12:00:00,Sunny,Low,1,Meal,scooter,0,No,5.00,100.00,UPI,Cancelled,"Customer Cancelled, said ""late""",'
    rows = [
        ("f.csv", 1, "﻿" + header),
        ("f.csv", 2, good + "\r"),
        ("f.csv", 3, ""),
        ("f.csv", 4, "ORD2,P1,30"),
        ("f.csv", 5, good.replace("5.00", "12,5")),
        ("f.csv", 6, good.replace("5.00", '"12,5"')),
        ("f.csv", 7, good.replace("2026-03-01", "01/03/2026")),
        ("f.csv", 8, good + ",extra"),
    ]
    lines = spark.createDataFrame(
        [(f, n, l, dt.datetime(2026, 3, 2)) for f, n, l in rows],
        "source_file string, line_no bigint, line string, file_arrived_at timestamp_ntz",
    )
    judged = {r.line_no: r for r in judge_lines(lines).collect()}
    assert set(judged) == {2, 4, 5, 6, 7, 8}
    assert judged[2].reason is None
    assert judged[2].cancellation_reason == 'Customer Cancelled, said "late"'
    assert judged[2].delivery_time_min is None
    assert {n: judged[n].reason for n in (4, 5, 6, 7, 8)} == {
        4: "field_count", 5: "field_count", 6: "bad_value", 7: "bad_value", 8: "field_count"}
    good_df = good_rows(judge_lines(lines))
    assert good_df.columns == [n for n, _ in EXTRACT_FIELDS] + ["source_file", "line_no", "loaded_at"]
    assert bad_lines(judge_lines(lines)).count() == 5


def test_ingest_is_once_per_file(spark, sf001, scratch):
    lines = read_csv_lines(spark, sf001)
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    half = set(files[: len(files) // 2])
    table = f"{scratch}/orders"
    first = lines.where(F.col("source_file").isin(*half))
    assert ingest.ingest_order_files(first, table) is not None
    # A run that stopped after writing its rows but before its manifest stays invisible.
    late = lines.where(~F.col("source_file").isin(*half))
    stopped = paths.new_version_name()
    late.select("source_file").distinct().write.parquet(f"{table}/files/{stopped}")
    judged = judge_lines(late).persist()
    bad_lines(judged).write.parquet(f"{table}/quarantine/{stopped}")
    order_table.write_month_partitions(good_rows(judged), f"{table}/data/{stopped}")
    assert ingest.ingest_order_files(lines, table) is not None
    assert ingest.ingest_order_files(lines, table) is None
    stored = ingest.read_ingested(spark, table)
    expected = good_rows(judge_lines(lines))
    assert stored.columns == expected.columns
    assert stored.exceptAll(expected).count() == 0
    assert expected.exceptAll(stored).count() == 0
    assert ingest.read_quarantine(spark, table).count() == bad_lines(judge_lines(lines)).count()


def test_ingested_rows_reach_the_reports_of_the_stored_table(spark, scratch):
    stored = orders_df(spark, [order(0), order(1, order_date=dt.date(2026, 4, 2))])
    table = f"{scratch}/orders"
    order_table.store_orders_by_month(stored, table)
    # Two made-up order files of one order each.
    tail = "12:00:00,Sunny,Low,1,Meal,scooter,0,No,5.00,50.00,UPI,Cancelled,Traffic Delay,"
    lines = spark.createDataFrame(
        [(f"inbox/{n}.csv", 2, f"ORD90000{n},P1,30,4.5,Arvapur,2026-04-0{n},{tail}") for n in (1, 2)],
        "source_file string, line_no bigint, line string",
    ).withColumn("file_arrived_at", F.lit(dt.datetime(2026, 4, 3)).cast("timestamp_ntz"))
    ingest.ingest_order_files(lines.where("source_file = 'inbox/1.csv'"), table)
    ingest.ingest_order_files(lines, table)
    trend = kpis.monthly_trend(order_table.read_stored_orders(spark, table)).collect()
    assert [(r.month, r.total_orders, r.cancelled_orders) for r in trend] == [("2026-03", 1, 0), ("2026-04", 3, 2)]
    # Merging the small folders keeps the rows, and the files stay known.
    order_table.store_orders_by_month(order_table.read_stored_orders(spark, table), table)
    assert ingest.ingest_order_files(lines, table) is None
    assert order_table.read_stored_orders(spark, table).count() == 4


def test_file_load_summary_laws(spark, odd):
    out = ingest.file_load_summary(read_csv_lines(spark, odd)).collect()
    lines = read_csv_lines(spark, odd)
    assert len(out) == lines.select("source_file").distinct().count()
    assert all(r.good_lines + r.bad_lines == r.data_lines for r in out)
    assert all(r.field_count_lines <= r.bad_lines for r in out)
    assert sum(r.good_lines for r in out) == good_rows(judge_lines(lines)).count()


def test_upsert_keeps_latest_and_is_idempotent(spark, sf001, scratch):
    stored = read_orders(spark, sf001)
    lines = read_csv_lines(spark, sf001)
    first = ingest.upsert_order_files(stored, lines, f"{scratch}/t", f"{scratch}/q1")
    merged = spark.read.parquet(first)
    assert merged.count() == merged.select("order_id").distinct().count()
    all_ids = stored.select("order_id").union(good_rows(judge_lines(lines)).select("order_id"))
    assert merged.count() == all_ids.distinct().count()
    latest = stored.select(*ORDER_COLUMNS).unionByName(good_rows(judge_lines(lines)).select(*ORDER_COLUMNS))
    best = latest.groupBy("order_id").agg(F.max("loaded_at").alias("loaded_at"))
    assert merged.join(best, ["order_id", "loaded_at"], "left_anti").count() == 0
    second = ingest.upsert_order_files(merged, lines, f"{scratch}/t", f"{scratch}/q2")
    again = spark.read.parquet(second)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    assert ingest.read_current_version(spark, f"{scratch}/t").count() == merged.count()


def test_upsert_of_touched_months_equals_full_merge(spark, odd, scratch):
    stored = read_orders(spark, odd)
    lines = read_csv_lines(spark, odd)
    table = f"{scratch}/monthly"
    ingest.create_monthly_table(stored, table)
    # A copy in memory: the upsert replaces files this listing would point at.
    listed = order_table.read_stored_orders(spark, table)
    before = spark.createDataFrame(listed.collect(), listed.schema)
    months_before = {r.month for r in before.select("month").distinct().collect()}
    touched = ingest.upsert_touched_months(table, lines, f"{scratch}/q")
    got = order_table.read_stored_orders(spark, table).select(*ORDER_COLUMNS)
    full = ingest.merge_latest(stored, good_rows(judge_lines(lines)))
    assert got.count() == got.select("order_id").distinct().count()
    assert sorted(r.order_id for r in got.select("order_id").collect()) == sorted(
        r.order_id for r in full.select("order_id").collect()
    )
    keys = ["order_id", "loaded_at", "source_file"]
    assert got.select(*keys).exceptAll(full.select(*keys)).count() == 0
    untouched = {m for m in months_before - set(touched) if m is not None}
    kept = order_table.read_stored_orders(spark, table).where(F.col("month").isin(*untouched))
    assert kept.exceptAll(before.where(F.col("month").isin(*untouched))).count() == 0
    got = spark.createDataFrame(got.collect(), got.schema)
    again = ingest.upsert_touched_months(table, lines, f"{scratch}/q2")
    assert sorted(again, key=str) == sorted(touched, key=str)
    rerun = order_table.read_stored_orders(spark, table).select(*ORDER_COLUMNS)
    assert rerun.exceptAll(got).count() == 0 and got.exceptAll(rerun).count() == 0


def test_upsert_moves_a_corrected_order_and_leaves_other_months_alone(spark, scratch):
    loaded = dt.datetime(2026, 3, 5, 9, 0, 0)
    stored = orders_df(spark, [
        order(0, order_date=dt.date(2026, 3, 1), loaded_at=loaded),
        order(1, order_date=dt.date(2026, 3, 2), loaded_at=loaded),
        order(2, order_date=dt.date(2026, 5, 3), loaded_at=loaded),
    ])
    table = f"{scratch}/t"
    ingest.create_monthly_table(stored, table)
    may_files = {f for f in order_table.read_stored_orders(spark, table).inputFiles() if "month=2026-05" in f}
    # A made-up arrived file: order 0 corrected to April and cancelled, plus a new order in April.
    header = ",".join(n for n, _ in EXTRACT_FIELDS)
    tail = "Sunny,Low,1,Meal,scooter,0,No,5.00,100.00,UPI"
    lines = spark.createDataFrame(
        [
            ("inbox/a.csv", 1, header),
            ("inbox/a.csv", 2, f"ORD100000,P1,30,4.5,Arvapur,2026-04-01,12:00:00,{tail},Cancelled,Traffic Delay,"),
            ("inbox/a.csv", 3, f"ORD100009,P1,30,4.5,Arvapur,2026-04-02,12:00:00,{tail},Delivered,,25.0"),
        ],
        "source_file string, line_no bigint, line string",
    ).withColumn("file_arrived_at", F.lit(dt.datetime(2026, 4, 3)).cast("timestamp_ntz"))
    touched = ingest.upsert_touched_months(table, lines, f"{scratch}/q")
    assert sorted(touched) == ["2026-03", "2026-04"]
    got = {r.order_id: (r.month, r.order_status) for r in order_table.read_stored_orders(spark, table).collect()}
    assert got == {
        "ORD100000": ("2026-04", "Cancelled"),
        "ORD100001": ("2026-03", "Delivered"),
        "ORD100002": ("2026-05", "Delivered"),
        "ORD100009": ("2026-04", "Delivered"),
    }
    assert may_files and may_files <= set(order_table.read_stored_orders(spark, table).inputFiles())


def test_upsert_drops_a_month_that_a_correction_empties(spark, scratch):
    loaded = dt.datetime(2026, 3, 5, 9, 0, 0)
    stored = orders_df(spark, [
        order(0, order_date=dt.date(2026, 3, 1), loaded_at=loaded),
        order(1, order_date=None, loaded_at=loaded),
    ])
    table = f"{scratch}/t"
    ingest.create_monthly_table(stored, table)
    # A made-up arrived file: both orders move to April.
    tail = "12:00:00,Sunny,Low,1,Meal,scooter,0,No,5.00,100.00,UPI,Delivered,,25.0"
    lines = spark.createDataFrame(
        [("inbox/a.csv", n + 2, f"ORD10000{n},P1,30,4.5,Arvapur,2026-04-01,{tail}") for n in (0, 1)],
        "source_file string, line_no bigint, line string",
    ).withColumn("file_arrived_at", F.lit(dt.datetime(2026, 4, 3)).cast("timestamp_ntz"))
    touched = ingest.upsert_touched_months(table, lines, f"{scratch}/q")
    assert sorted(touched, key=str) == ["2026-03", "2026-04", None]
    got = [(r.order_id, r.month) for r in order_table.read_stored_orders(spark, table).orderBy("order_id").collect()]
    assert got == [("ORD100000", "2026-04"), ("ORD100001", "2026-04")]


def test_line_parser_on_long_and_malformed_fields(spark):
    long_text = "x" * 1_000_000
    start, end = "O1,P1,30,4.5,Arvapur,2026-04-01,12:00:00,Sunny,Low,1,Meal,scooter,0,No,5.00,100.00,UPI,Cancelled,", ",25.0"
    # Made-up lines: a very long quoted field, text after a closing quote, two carriage returns.
    texts = [f'{start}"{long_text}"{end}', f'{start}"abc"def{end}', f"{start}late{end}\r\r", f'{start}"a,b"c{end}', f"{start}late{end}\r"]
    lines = spark.createDataFrame(
        [("f.csv", n + 2, text) for n, text in enumerate(texts)], "source_file string, line_no bigint, line string"
    ).withColumn("file_arrived_at", F.lit(dt.datetime(2026, 4, 3)).cast("timestamp_ntz"))
    judged = judge_lines(lines).orderBy("line_no").collect()
    assert [r.reason is None for r in judged] == [True, False, False, False, True]
    assert judged[0].cancellation_reason == long_text


def test_a_small_load_writes_one_file_per_month(spark, scratch):
    import glob

    rows = [order(i, order_date=dt.date(2026, 3 + i % 2, 1 + i % 28)) for i in range(200)]
    order_table.store_orders_by_month(orders_df(spark, rows), f"{scratch}/table")
    assert len(glob.glob(f"{scratch}/table/data/*/month=*/*.parquet")) == 2
