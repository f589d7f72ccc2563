"""Spark settings for running the jobs on large data.

``large_data_conf`` returns settings a deployment passes to its session
builder (or spark-submit); nothing here changes a running session.
"""

from __future__ import annotations

import math

MIB = 1 << 20

# Target size of a shuffle partition and of a scan split.
PARTITION_BYTES = 256 * MIB


def shuffle_partitions_for(shuffle_bytes: int, partition_bytes: int = PARTITION_BYTES, minimum: int = 200) -> int:
    """Initial shuffle partition count so each holds about ``partition_bytes``.

    Adaptive execution coalesces small ones at run time, so erring high is
    cheap while erring low makes tasks spill.
    """
    return max(minimum, math.ceil(shuffle_bytes / partition_bytes))


def large_data_conf(largest_shuffle_bytes: int, checkpoint_dir: str) -> dict[str, str]:
    """Settings for a cluster run whose largest shuffle moves about ``largest_shuffle_bytes``.

    Adaptive execution re-plans joins and coalesces partitions at run time
    and splits skewed join and rebalance partitions; the state of streaming
    upserts (one entry per order) lives in RocksDB instead of the JVM heap;
    staged data and checkpoints go to ``checkpoint_dir`` on shared storage.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(largest_shuffle_bytes)),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.session.timeZone": "UTC",
    }
