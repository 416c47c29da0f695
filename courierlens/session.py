"""A SparkSession configured for the order reports, and shuffle sizing.

Adaptive execution re-plans at runtime from measured shuffle sizes: it
coalesces small shuffle partitions, splits skewed ones in joins and turns a
sort-merge join into a broadcast join when one side turns out small.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes of shuffle data per task after adaptive coalescing.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024

BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shuffle_partitions_for(input_bytes: int, cores: int, target: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions: enough for ``target`` bytes each, at least 2 per core.

    Adaptive execution then coalesces the ones that come out small.
    """
    return max(2 * cores, math.ceil(input_bytes / target))


def build_session(
    app_name: str = "courierlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with adaptive execution and the settings above.

    ``extra`` settings win over the defaults; on a cluster, pass the shuffle
    partitions from ``shuffle_partitions_for`` and leave ``master`` unset.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
