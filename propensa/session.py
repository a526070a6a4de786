"""Build the Spark session and run independent steps concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Feature blocks are already partitioned by client, so they can be joined without a reshuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Streaming state grows with the number of clients, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Training checkpoints its state repeatedly, so clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single feature table generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "propensa", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended config. Callers set master, memory and directories."""
    options = {**RECOMMENDED_CONF, **(conf or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use idle executors, and return their results in order.

    Waits for all steps to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
