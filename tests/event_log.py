"""Run Spark in a subprocess and read query plans and task metrics from its event log."""

import json
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from multiprocessing import get_context

from pitwall.session import CHECKPOINT_DIR_CONF, build_session
from tests.support import TEST_SESSION

EVENT_LOG_SESSION = {
    **TEST_SESSION,
    "spark.driver.memory": "4g",
    # The JVM is too short-lived to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}

# Maps each metric name to its (section, field) in the event log's task metrics.
METRICS = {
    "rows_read": ("Input Metrics", "Records Read"),
    "rows_written": ("Output Metrics", "Records Written"),
    "rows_received": ("Shuffle Read Metrics", "Total Records Read"),
    "bytes_received": ("Shuffle Read Metrics", "Local Bytes Read"),
    "bytes_shuffled": ("Shuffle Write Metrics", "Shuffle Bytes Written"),
}


@contextmanager
def labelled(spark, label):
    """Label the jobs run inside a ``with`` block by this thread and by any streams it starts."""
    spark.sparkContext.setLocalProperty("label", label)
    yield
    spark.sparkContext.setLocalProperty("label", None)


def materialize(df):
    df.write.format("noop").mode("overwrite").save()


class EventLog:
    """Query plans and task metrics parsed from a Spark event log, grouped by label."""

    def __init__(self, path):
        self.executions = {}
        self.stages = defaultdict(lambda: defaultdict(list))
        self.execution_ids = defaultdict(set)
        stage_labels = {}
        with path.open() as log_file:
            for line in log_file:
                if "SQLExecutionStart" in line[:100]:
                    event = json.loads(line)
                    self.executions[event["executionId"]] = event
                elif "StageSubmitted" in line[:100]:
                    event = json.loads(line)
                    label = stage_labels[event["Stage Info"]["Stage ID"]] = event[
                        "Properties"
                    ].get("label")
                    self.execution_ids[label].add(
                        int(event["Properties"].get("spark.sql.execution.id", -1))
                    )
                elif "TaskEnd" in line[:100] and "Task Metrics" in (
                    event := json.loads(line)
                ):
                    self.stages[stage_labels[event["Stage ID"]]][
                        event["Stage ID"]
                    ].append(event["Task Metrics"])

    def by_stage(self, label, metric):
        """Return the per-task values of a metric, as one list per stage."""
        section, field = METRICS[metric]
        return [
            [task[section][field] for task in tasks]
            for tasks in self.stages[label].values()
        ]

    def total(self, label, metric):
        return sum(map(sum, self.by_stage(label, metric)))

    def nodes(self, label):
        """Return every operator in the initial physical plans for a label."""

        def walk(node):
            return [
                node,
                *(
                    descendant
                    for child in node["children"]
                    for descendant in walk(child)
                ),
            ]

        executions = (
            self.executions[execution_id]
            for execution_id in self.execution_ids[label] - {-1}
        )
        return [
            node
            for execution in executions
            for node in walk(execution["sparkPlanInfo"])
        ]


def _run_scenario(scenario, folder, arguments, settings):
    dir_settings = {
        "spark.eventLog.dir": str(folder),
        CHECKPOINT_DIR_CONF: str(folder / "scratch"),
    }
    spark = build_session("logged", EVENT_LOG_SESSION | dir_settings | settings)
    spark.sparkContext.setLogLevel("ERROR")
    try:
        return scenario(spark, folder, *arguments)
    except Exception as error:
        # JVM exceptions cannot be pickled and sent to the parent process.
        raise RuntimeError(str(error)) from None
    finally:
        spark.stop()


def run_with_event_log(scenario, folder, *arguments, settings=None):
    """Call ``scenario(spark, folder, *arguments)`` in a subprocess and return its event log and result."""
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        result = executor.submit(
            _run_scenario, scenario, folder, arguments, settings or {}
        ).result()
    return EventLog(next(folder.glob("local-*"))), result
