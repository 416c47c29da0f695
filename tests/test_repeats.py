"""Only rows whose key may repeat are shuffled, and the pick stays exact."""

import datetime as dt

from pyspark.sql import functions as F

from courierlens.operators.dedupe import pick_per_key
from courierlens.operators.repeats import pick_among_repeats, repeated_key_marks, split_by_marks
from courierlens.plans import ingest
from courierlens.schema import EXTRACT_FIELDS
from courierlens.sources import order_table
from tests.fixtures import order, orders_df


def test_every_repeated_key_is_marked_and_few_others(spark):
    ids = [(str(n), n) for n in range(20_000)] + [(str(n), -n) for n in range(1, 20_000, 10)] + [(None, 1), (None, 2), ("", 3)]
    rows = spark.createDataFrame(ids, "id string, version int").repartition(7)
    marks = repeated_key_marks(rows, "id")
    single, repeated = (part.collect() for part in split_by_marks(rows, "id", marks))
    again = {i for i, version in ids if version < 0} | {None}
    assert len(single) + len(repeated) == len(ids)
    assert not again & {r.id for r in single}
    assert len({r.id for r in repeated} - again) < 20
    got = pick_among_repeats(rows, "id", ["version"], marks)
    assert sorted(got.collect(), key=str) == sorted(pick_per_key(rows, "id", ["version"]).collect(), key=str)


def test_upsert_copies_other_rows_of_a_month_in_their_order(spark, scratch):
    loaded = dt.datetime(2026, 3, 5, 9, 0, 0)
    rows = [order(n, order_date=dt.date(2026, 3, 1 + n % 28), loaded_at=loaded) for n in range(300)]
    ingest.create_monthly_table(orders_df(spark, rows), f"{scratch}/t")
    before = [r.order_id for r in order_table.read_stored_orders(spark, f"{scratch}/t").collect()]
    # A made-up arrived file that corrects one order.
    line = "ORD100007,P1,30,4.5,Arvapur,2026-03-08,12:00:00,Sunny,Low,1,Meal,scooter,0,No,5.00,100.00,UPI,Cancelled,late,"
    lines = spark.createDataFrame(
        [("inbox/a.csv", 1, ",".join(n for n, _ in EXTRACT_FIELDS)), ("inbox/a.csv", 2, line)],
        "source_file string, line_no bigint, line string",
    ).withColumn("file_arrived_at", F.lit(dt.datetime(2026, 4, 3)).cast("timestamp_ntz"))
    assert ingest.upsert_touched_months(f"{scratch}/t", lines, f"{scratch}/q") == ["2026-03"]
    folders = order_table.current_folders(spark, f"{scratch}/t")
    copied, changed = ([r.order_id for r in order_table.read_folders(spark, f"{scratch}/t", [f]).collect()] for f in sorted(folders))
    assert copied == [i for i in before if i != "ORD100007"]
    assert changed == ["ORD100007"]
