"""Helpers for inspecting Spark's final physical plans and event log metrics."""

import json
import re
from pathlib import Path


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def capture_event_log(spark, log_dir: Path, action) -> str:
    """Run an action with a dedicated event log and return the log's contents."""
    log_dir.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return (log_dir / "events").read_text()


def shuffled_bytes(log: str) -> int:
    return sum(map(int, re.findall(r'"Shuffle Bytes Written":(\d+)', log)))


def uncompressed_shuffle_bytes(log: str) -> int:
    """Return the in-memory size of shuffled rows, which the compressed shuffle size understates."""
    return sum(map(int, re.findall(r'"data size","Update":"(\d+)"', log)))


def records_read(log: str) -> int:
    return sum(map(int, re.findall(r'"Records Read":(\d+)', log)))


def max_task_shuffle_records(log: str) -> int:
    """Return the maximum number of shuffle records read by a single task."""
    return max(map(int, re.findall(r'"Total Records Read":(\d+)', log)))


def max_task_aggregate_groups(log: str) -> int:
    """Return the maximum number of groups buffered and output by one HashAggregate in one task."""
    events = [json.loads(line) for line in log.splitlines()]
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes.extend(node["children"])
    accumulator_ids = {
        metric["accumulatorId"]
        for node in nodes
        for metric in node["metrics"]
        if (node["nodeName"], metric["name"])
        == ("HashAggregate", "number of output rows")
    }
    return max(
        int(accumulator["Update"])
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
        for accumulator in event["Task Info"]["Accumulables"]
        if accumulator["ID"] in accumulator_ids
    )
