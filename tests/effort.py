"""Spark execution metrics for a block of test code, including eager jobs, from the event log."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_shuffled: int = 0
    # Maximum number of shuffle records written by a single task.
    task_rows_shuffled: int = 0
    # Peak execution memory of any single task (sorts, joins and aggregations), in bytes.
    task_memory: int = 0
    # File scan metrics as (metric name, scanned location, value).
    scans: list[tuple[str, str, int]] = field(default_factory=list)

    def rows_read(self, location: str) -> int:
        return self._total("number of output rows", location)

    def files_opened(self, location: str) -> int:
        return self._total("number of files read", location)

    def bytes_opened(self, location: str) -> int:
        return self._total("size of files read", location)

    def _total(self, metric: str, location: str) -> int:
        return sum(
            value
            for name, path, value in self.scans
            if name == metric and location in path
        )


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics for the enclosed block, populated when the block exits."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, sc.conf(), sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = list(map(json.loads, Path(log_dir, "events").read_text().splitlines()))

    scan_metrics, totals = {}, Counter()
    for event in events:
        if "sparkPlanInfo" in event:
            scan_metrics.update(_scan_metrics(event["sparkPlanInfo"]))
        for accum_id, value in event.get("accumUpdates", []):
            totals[accum_id] = value
        if task_metrics := event.get("Task Metrics"):
            shuffle_records = task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.rows_shuffled += shuffle_records
            metrics.task_rows_shuffled = max(
                metrics.task_rows_shuffled, shuffle_records
            )
            metrics.task_memory = max(
                metrics.task_memory, task_metrics["Peak Execution Memory"]
            )
            for update in event["Task Info"]["Accumulables"]:
                if update.get("Metadata") == "sql":
                    totals[update["ID"]] += int(update["Update"])
    metrics.scans = [
        (*metric, totals[accum_id]) for accum_id, metric in scan_metrics.items()
    ]


def _scan_metrics(node: dict) -> Iterator[tuple[int, tuple[str, str]]]:
    if location := node["metadata"].get("Location"):
        yield from (
            (metric["accumulatorId"], (metric["name"], location))
            for metric in node["metrics"]
        )
    for child in node["children"]:
        yield from _scan_metrics(child)
