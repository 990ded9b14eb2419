"""Checks of the trace tables against each other.

Missing partners are found by anti-joins.  Usage is checked against the state
of its task and of its machine at its start, by one merge each.  Those checks
see only the distinct keys of the usage rows; whole rows are read again for the
failing keys alone.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators import latest_before
from tracelens.schema import MACHINE_ADD, MACHINE_REMOVE, SCHEDULE, TASK_KEY
from tracelens.session import shared_folder
from tracelens.sources.tables import Trace

# Check -> the table whose rows it judges.
CHECKS = {
    "event_without_job": "task_events",
    "constraint_without_task": "task_constraints",
    "attribute_without_machine": "machine_attributes",
    "usage_without_run": "task_usage",
    "usage_on_other_machine": "task_usage",
    "usage_while_removed": "task_usage",
}


def failing_usage(task_usage: DataFrame, task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Usage rows that contradict the events up to their start, each with ``check_name``.

    A row fails if its task was never scheduled; if it was, last on other
    machines only (an unknown machine may be any); or if its machine was last
    removed, not added.  A row that fails several checks comes once for each.
    """
    key = [*TASK_KEY, "machine_id", "start_time"]
    scheduled = (task_events.filter(F.col("event_type") == SCHEDULE).groupBy(*TASK_KEY, F.col("time").alias("t"))
                 .agg(F.collect_set("machine_id").alias("machines"), F.bool_or(F.col("machine_id").isNull()).alias("unknown"))
                 .select(*TASK_KEY, "t", F.struct("machines", "unknown").alias("run")))
    switched = (machine_events.filter(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE)).groupBy("machine_id", F.col("time").alias("t"))
                .agg(F.struct((F.max("event_type") == MACHINE_REMOVE).alias("removed")).alias("machine")))
    rows = latest_before(task_usage.select(*key).distinct(), scheduled, keys=list(TASK_KEY), time="start_time", out="run")
    elsewhere = ~F.col("run.unknown") & ~F.array_contains("run.machines", F.col("machine_id"))
    rows = rows.filter(~F.col("is_state")).select(*key, F.col("run").isNull().alias("without"), elsewhere.alias("elsewhere"))
    rows = latest_before(rows, switched, keys=["machine_id"], time="start_time", out="machine").filter(~F.col("is_state"))
    failed = F.array_compact(F.array(F.when(F.col("without"), "usage_without_run"), F.when(F.col("elsewhere"), "usage_on_other_machine"),
                                     F.when(F.col("machine.removed"), "usage_while_removed")))
    return task_usage.join(rows.select(*key, F.explode(failed).alias("check_name")), key)


def failing_rows(trace: Trace) -> DataFrame:
    """All rows that contradict another table, each with the name of its check,
    in the columns of all checked tables."""
    def orphans(check: str, partners: DataFrame, key: list[str]) -> DataFrame:
        rows = getattr(trace, CHECKS[check])
        return rows.join(partners.select(*key).distinct(), key, "left_anti").withColumn("check_name", F.lit(check))

    found = [orphans("event_without_job", trace.job_events, ["job_id"]),
             orphans("constraint_without_task", trace.task_events, list(TASK_KEY)),
             orphans("attribute_without_machine", trace.machine_events, ["machine_id"]),
             failing_usage(trace.task_usage, trace.task_events, trace.machine_events)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


TRACE_CONSISTENCY_SQL = """
WITH usage AS (
  SELECT u.*, (SELECT max(time) FROM task_events e WHERE e.event_type = 1 AND e.job_id = u.job_id
                 AND e.task_index = u.task_index AND e.time <= u.start_time) AS run,
         (SELECT arg_max(event_type, (time, event_type)) FROM machine_events m WHERE event_type IN (0, 1)
            AND m.machine_id = u.machine_id AND m.time <= u.start_time) AS switch
  FROM task_usage u)
SELECT 'event_without_job' AS check_name, count(*) AS n_rows, count(*) FILTER (WHERE job_id NOT IN (SELECT job_id FROM job_events)) AS n_bad
FROM task_events
UNION ALL SELECT 'constraint_without_task', count(*), count(*) FILTER (WHERE (job_id, task_index) NOT IN (SELECT (job_id, task_index) FROM task_events))
FROM task_constraints
UNION ALL SELECT 'attribute_without_machine', count(*), count(*) FILTER (WHERE machine_id NOT IN (SELECT machine_id FROM machine_events))
FROM machine_attributes
UNION ALL SELECT 'usage_without_run', count(*), count(*) FILTER (WHERE run IS NULL) FROM usage
UNION ALL SELECT 'usage_on_other_machine', count(*), count(*) FILTER (WHERE run IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM task_events e WHERE e.event_type = 1 AND e.job_id = u.job_id AND e.task_index = u.task_index AND e.time = u.run
    AND coalesce(e.machine_id, u.machine_id) = u.machine_id)) FROM usage u
UNION ALL SELECT 'usage_while_removed', count(*), count(*) FILTER (WHERE switch = 1) FROM usage
"""


def trace_consistency_job(spark: SparkSession, trace_dir: str, aside: str | None = None) -> DataFrame:
    """Write the failing rows aside, partitioned by check, and count them.

    They go to ``aside``, which must not exist yet, or to a new shared folder.
    """
    trace = Trace(spark, trace_dir)
    aside = aside or f"{shared_folder(spark)}/inconsistent-{uuid.uuid4().hex}"
    rows = failing_rows(trace)
    rows.write.partitionBy("check_name").parquet(aside)
    bad = spark.read.schema(rows.schema).parquet(aside).groupBy("check_name").agg(F.count("*").alias("n_bad"))
    sizes = reduce(DataFrame.unionAll, [
        getattr(trace, table).agg(F.count("*").alias("n_rows"))
        .select(F.explode(F.array(*[F.lit(c) for c in CHECKS if CHECKS[c] == table])).alias("check_name"), "n_rows")
        for table in dict.fromkeys(CHECKS.values())])
    return sizes.join(bad, "check_name", "left").select("check_name", "n_rows", F.coalesce("n_bad", F.lit(0)).alias("n_bad"))
