"""Pass each order id through a stream once, keeping its first arrival.

Each micro-batch picks the least row of every id by (loaded_at, source_file) and leaves out
the ids that earlier micro-batches emitted.  Those are read from the output itself, of which
only the id column is needed, so no order row is kept as streaming state.  Each batch writes
its own ``batch=<id>`` folder, and readers take the newest version of it if the batch was
replayed.  A replayed batch looks only at the batches before it, so a restart emits the same
ids again and never an id twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courierlens.operators.dedupe import pick_per_key
from courierlens.schema import ORDER_COLUMNS, ORDER_SCHEMA
from courierlens.sources import paths
from courierlens.streaming.common import start


def emitted_before(spark: SparkSession, out_path: str, batch_id: int) -> DataFrame | None:
    """Order ids that the micro-batches before ``batch_id`` emitted; None if there are none."""
    batches = {f: int(f.rsplit("/", 2)[1].removeprefix("batch=")) for f in paths.newest_batches(spark, out_path)}
    folders = [f for f, n in batches.items() if n < batch_id]
    return spark.read.schema(ORDER_SCHEMA).parquet(*folders).select("order_id") if folders else None


def stream_dedup_orders(
    orders: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each order id's first arrival under ``out_path`` (one folder per micro-batch)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        first = pick_per_key(batch, "order_id", ["loaded_at", "source_file"], latest=False, columns=ORDER_COLUMNS)
        earlier = emitted_before(batch.sparkSession, out_path, batch_id)
        new = first if earlier is None else first.join(earlier, "order_id", "left_anti")
        # A missing id equals none in a join, but also passes only once.
        if earlier is not None and not earlier.where("order_id IS NULL").isEmpty():
            new = new.where("order_id IS NOT NULL")
        new.write.parquet(paths.new_version(f"{out_path}/batch={batch_id}"))

    return start(orders.writeStream.foreachBatch(publish), checkpoint, available_now)


def read_arrivals(spark: SparkSession, out_path: str) -> DataFrame:
    """Every first arrival emitted so far."""
    return spark.read.schema(ORDER_SCHEMA).parquet(*paths.newest_batches(spark, out_path)).select(*ORDER_COLUMNS)
