"""Collect task input, output and shuffle metrics from the Spark event log."""

import json
import os
import time
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from typing import BinaryIO
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    peak_task_memory: int = 0
    # Unlike peak_task_memory, this includes the hash tables built by shuffle joins.
    peak_task_heap: int = 0
    fetched_by_stage: dict[int, list[int]] = field(
        default_factory=lambda: defaultdict(list)
    )

    def largest_share(self) -> float:
        """Return the largest fraction of a shuffle read by one task, ignoring small shuffles."""
        large_stages = (
            counts for counts in self.fetched_by_stage.values() if sum(counts) > 4000
        )
        return max(max(counts) / sum(counts) for counts in large_stages)

    def add(self, event: dict) -> None:
        metrics = event["Task Metrics"]
        self.rows_read += metrics["Input Metrics"]["Records Read"]
        self.rows_written += metrics["Output Metrics"]["Records Written"]
        self.rows_shuffled += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        self.bytes_shuffled += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        self.peak_task_memory = max(
            self.peak_task_memory, metrics["Peak Execution Memory"]
        )
        self.peak_task_heap = max(
            self.peak_task_heap, metrics["Peak On Heap Execution Memory"]
        )
        shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        self.fetched_by_stage[event["Stage ID"]].append(shuffle_rows_read)


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield metrics for the tasks run in the block. They are populated when the block exits."""
    log_dir = Path(spark.conf.get("spark.eventLog.dir"))
    metrics = TaskMetrics()
    with open(log_dir / f"{spark.sparkContext.applicationId}.inprogress", "rb") as log:
        log.seek(0, os.SEEK_END)
        _read_new_event_lines(spark, log)
        yield metrics
        for line in _read_new_event_lines(spark, log):
            if (
                line.startswith(b'{"Event":"SparkListenerTaskEnd"')
                and b'"Task Metrics"' in line
            ):
                metrics.add(json.loads(line))


def _read_new_event_lines(spark: SparkSession, log: BinaryIO) -> list[bytes]:
    """Return new event log lines. Logging is asynchronous, so poll until a marker job appears."""
    marker = uuid4().hex
    buffer = b""
    deadline = time.monotonic() + 60
    spark.sparkContext.setJobDescription(marker)
    spark.range(1).collect()
    spark.sparkContext.setJobDescription(None)
    while marker.encode() not in buffer:
        assert time.monotonic() < deadline
        time.sleep(0.05)
        buffer += log.read()
    return buffer.partition(marker.encode())[0].splitlines()
