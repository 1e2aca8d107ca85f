"""Helpers for collecting task metrics from the Spark event log."""

import json
import time
import uuid
from pathlib import Path

_PLAN_EVENTS = (
    "SparkListenerSQLExecutionStart",
    "SparkListenerSQLAdaptiveExecutionUpdate",
)
_TIMEOUT_SECONDS = 60


def event_log_settings(log_dir):
    """Return Spark settings for a single uncompressed event log in ``log_dir``, excluding large query plan events."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.{e}" for e in _PLAN_EVENTS
        ),
    }


def collect_task_metrics(spark, action):
    """Run ``action`` and return the metrics for each of its tasks."""
    [log_path] = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "*.inprogress"
    )
    with log_path.open("rb") as log_file:
        log_file.seek(log_path.stat().st_size)
        _read_events_until_marker(spark, log_file)
        action()
        lines = _read_events_until_marker(spark, log_file).splitlines()
    return [
        json.loads(line)["Task Metrics"]
        for line in lines
        if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
    ]


def _read_events_until_marker(spark, log_file):
    """Run a marker job and read until it appears, since the event log is written asynchronously."""
    marker = uuid.uuid4().hex
    buffer = b""
    deadline = time.monotonic() + _TIMEOUT_SECONDS
    spark.sparkContext.setJobDescription(marker)
    spark.range(1, numPartitions=1).collect()
    spark.sparkContext.setJobDescription(None)
    while marker.encode() not in buffer:
        assert time.monotonic() < deadline, "The event log has stalled"
        time.sleep(0.05)
        buffer += log_file.read()
    return buffer[: buffer.index(marker.encode())]
