"""Hourly city windows are emitted once, after the lateness allowance, without late rows."""

import datetime as dt
import time

from courierlens.schema import ORDER_SCHEMA
from courierlens.streaming.common import order_row_stream
from courierlens.streaming.windows import account_for_all_orders, stream_city_order_windows
from tests.fixtures import cancelled, order, orders_df


def test_windows_close_after_lateness(spark, scratch):
    day = dt.date(2026, 3, 1)
    files = [
        [
            order(0, order_date=day, order_time="10:15:00"),
            cancelled(1, order_date=day, order_time="10:45:00"),
            order(2, city="Belmora", order_date=day, order_time="11:30:00"),
            order(3, order_date=day, order_time="7:5"),
        ],
        # Moves the watermark to 13:10 for the following micro-batches.
        [order(4, order_date=day, order_time="15:10:00")],
        # Counted, but its window never closes in this stream.  This batch
        # closes the 10:00 and 11:00 windows and emits them.
        [order(7, city="Belmora", order_date=day, order_time="14:00:00")],
        # Older than the watermark once those windows are emitted: dropped,
        # so no window is emitted twice.
        [
            order(5, order_date=day, order_time="10:20:00"),
            order(6, order_date=day, order_time="12:30:00"),
        ],
    ]
    inbox = f"{scratch}/inbox"
    for rows in files:
        orders_df(spark, rows).coalesce(1).write.mode("append").parquet(inbox)
        time.sleep(1.1)
    stream = order_row_stream(spark, inbox, max_files_per_trigger=1)
    assert stream.schema == ORDER_SCHEMA
    stream_city_order_windows(stream, f"{scratch}/out", f"{scratch}/cp", lateness="2 hours").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    at = lambda h: dt.datetime(2026, 3, 1, h)
    assert got == [
        (at(10), at(11), "Arvapur", 2, 1),
        (at(11), at(12), "Belmora", 1, 0),
    ]
    every = orders_df(spark, [row for rows in files for row in rows])
    parts = account_for_all_orders(spark.read.parquet(f"{scratch}/out"), every)
    assert sorted((r.part, r.window_start.hour, r.city, r.total_orders, r.cancelled_orders) for r in parts.collect()) == [
        ("final", 10, "Arvapur", 2, 1),
        ("final", 11, "Belmora", 1, 0),
        ("late", 10, "Arvapur", 1, 0),
        ("open", 12, "Arvapur", 1, 0),
        ("open", 14, "Belmora", 1, 0),
        ("open", 15, "Arvapur", 1, 0),
    ]
