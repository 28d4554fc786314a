"""SparkSession builder with the configuration that the jobs are tuned for."""

import os
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Page and archive shuffle partitions are small but costly to parse, so keep parallelism high.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # JVM case mappings give the same results and save seconds of startup time per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Sketches and quantile summaries fall back to sort-based aggregation beyond this many groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Loops and micro-batches repeat the same stages, so reuse their compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state grows with the number of keys, so on a cluster it is stored off-heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override this module's defaults.

    Leave ``master`` unset under ``spark-submit``, which then determines the cluster and its size.
    The library's results do not depend on these settings, so any session can be used.
    """
    builder = SparkSession.builder.appName("sitewarden").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(
            "spark.sql.shuffle.partitions", _get_local_thread_count(master)
        )
    else:
        builder = builder.config(map=CLUSTER_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def _get_local_thread_count(master: str) -> int:
    match = re.match(r"local\[(\d+)", master)
    return int(match[1]) if match else os.cpu_count()
