"""Test helpers for reading executed plans and stage metrics from the Spark event log."""

import json
from collections.abc import Iterator
from pathlib import Path

_EXCLUDED_EVENTS = ("TaskStart", "TaskEnd", "StageSubmitted", "JobStart")


def event_log_settings(log_dir: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"SparkListener{name}" for name in _EXCLUDED_EVENTS
        ),
    }


class EventLogReader:
    """Read the Spark events logged after this reader was created."""

    def __init__(self, spark):
        self._bus = spark.sparkContext._jsc.sc().listenerBus()
        (self._file,) = Path(
            spark.conf.get("spark.eventLog.dir").removeprefix("file://")
        ).glob("local-*")
        self._bus.waitUntilEmpty(120_000)
        self._start = self._file.stat().st_size

    def _containing(self, marker: bytes) -> Iterator[dict]:
        self._bus.waitUntilEmpty(120_000)
        with self._file.open("rb") as log:
            log.seek(self._start)
            yield from (
                json.loads(line)
                for line in log
                if line.startswith(b'{"Event"') and marker in line
            )

    def operators(self) -> list[list[str]]:
        """Return the node names in each query's final physical plan."""

        def collect_node_names(node):
            return [
                node["nodeName"].strip(),
                *(
                    name
                    for child in node["children"]
                    for name in collect_node_names(child)
                ),
            ]

        plans = {
            event["executionId"]: event["sparkPlanInfo"]
            for event in self._containing(b'"sparkPlanInfo"')
        }
        return [collect_node_names(plan) for plan in plans.values()]

    def most_tasks(self) -> int:
        """Return the maximum number of tasks in any completed stage."""
        stages = (
            event["Stage Info"]
            for event in self._containing(b'"SparkListenerStageCompleted"')
        )
        return max(stage["Number of Tasks"] for stage in stages)

    def total(self, metric: str) -> int:
        """A task metric, such as ``output.recordsWritten``, summed over all stages."""
        stages = (
            event["Stage Info"]
            for event in self._containing(b'"SparkListenerStageCompleted"')
        )
        accumulators = (
            accumulator for stage in stages for accumulator in stage["Accumulables"]
        )
        return sum(
            int(accumulator["Value"])
            for accumulator in accumulators
            if accumulator["Name"] == f"internal.metrics.{metric}"
        )
