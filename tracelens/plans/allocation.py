"""What the cluster has, what it has promised to tasks, and what tasks use.

Capacity, promises and use are step functions of time.  They are averaged over
the hours of the window from their changes alone, so neither a machine nor a
long-running task costs a row per hour.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.operators import grid_averages
from tracelens.plans.machines import capacity_changes
from tracelens.schema import (
    CAPACITY_USAGE, LOST, REQUEST_USAGE, SCHEDULE, SUBMIT, TASK_KEY, US_PER_HOUR, WINDOW_END, WINDOW_START,
)
from tracelens.sources.tables import read_table

HOURS = (WINDOW_END - WINDOW_START) // US_PER_HOUR


def _amount(column: str | Column) -> Column:
    """Amounts are summed as decimals: what comes and goes leaves no residue."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(28,18)")


def request_changes(task_events: DataFrame) -> DataFrame:
    """Changes ``(resource, t, requested)`` of what running tasks have been promised.

    A task runs while its latest row that isn't an update is a SCHEDULE, and is
    promised its mean request over all its rows.
    """
    columns = {r: REQUEST_USAGE[r][0] for r in CAPACITY_USAGE}
    marks = (task_events.select(*TASK_KEY, "time", "event_type", *columns.values()).repartition(*TASK_KEY)
             .groupBy(*TASK_KEY, "time", "event_type")
             .agg(*[f(_amount(c)).alias(f"{f.__name__}_{r}") for r, c in columns.items() for f in (F.sum, F.count)]))
    task = Window.partitionBy(*TASK_KEY)
    means = {r: _amount(F.try_divide(F.sum(f"sum_{r}").over(task), F.sum(f"count_{r}").over(task))) for r in columns}
    turns = marks.select(*TASK_KEY, "time", "event_type", *[m.alias(r) for r, m in means.items()]).filter(
        (F.col("event_type") > SUBMIT) & (F.col("event_type") <= LOST))
    runs = (F.col("event_type") == SCHEDULE).cast("int")
    turn = runs - F.lag(runs, 1, 0).over(task.orderBy("time", "event_type"))
    return (turns.withColumn("turn", turn).filter("turn != 0")
            .select(F.col("time").alias("t"), F.inline(F.array(*[
                F.struct(F.lit(r).alias("resource"), _amount(F.col("turn") * F.col(r)).alias("requested")) for r in columns]))))


def usage_changes(task_usage: DataFrame) -> DataFrame:
    """Changes ``(resource, t, used)`` of what tasks use."""
    entries = F.array(*[F.struct(F.lit(r).alias("resource"), F.col(edge).alias("t"), _amount(sign * F.col(column)).alias("used"))
                        for r, (_, column) in CAPACITY_USAGE.items() for edge, sign in (("start_time", 1), ("end_time", -1))])
    return task_usage.filter("end_time > start_time").select(F.inline(entries))


def cluster_allocation_hourly(machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Capacity online, requests of running tasks, and use, averaged over each
    hour of the window, for CPU and memory."""
    capacity = [capacity_changes(machine_events, column).select(F.lit(r).alias("resource"), "t", F.col("dc").alias("capacity"))
                for r, (column, _) in CAPACITY_USAGE.items()]
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                     [*capacity, request_changes(task_events), usage_changes(task_usage)]).filter(F.col("t") < WINDOW_END)
    grid = machine_events.sparkSession.range(HOURS).select(
        F.explode(F.array(*map(F.lit, CAPACITY_USAGE))).alias("resource"), F.col("id").alias("cell"))
    return (grid_averages(changes, grid, key="resource", values=["capacity", "requested", "used"], start=WINDOW_START, width=US_PER_HOUR)
            .withColumnRenamed("cell", "hour"))


# Every step and usage row meets the hours it covers.
CLUSTER_ALLOCATION_HOURLY_SQL = f"""
WITH hours AS (SELECT hour, {WINDOW_START} + hour * {US_PER_HOUR} AS lo, {WINDOW_START} + (hour + 1) * {US_PER_HOUR} AS hi
               FROM range({HOURS}) r(hour)),
caps AS (SELECT 'cpu' AS resource, machine_id, time, event_type, cpus AS c FROM machine_events WHERE cpus IS NOT NULL
         UNION ALL SELECT 'mem', machine_id, time, event_type, memory FROM machine_events WHERE memory IS NOT NULL),
states AS (
  SELECT resource, machine_id, time,
         last_value(CASE WHEN time < {WINDOW_START} THEN (event_type <> 1)::INT WHEN event_type < 2 THEN 1 - event_type END IGNORE NULLS) OVER w AS is_on,
         coalesce(last_value(CASE WHEN time >= {WINDOW_START} AND event_type = 2 THEN c END IGNORE NULLS) OVER w, first_value(c) OVER w) AS c,
         coalesce(lead(time) OVER w, {WINDOW_END}) AS until
  FROM caps WINDOW w AS (PARTITION BY resource, machine_id ORDER BY time, event_type, c)),
spans AS (
  SELECT resource, 1 AS what, greatest(time, {WINDOW_START}) AS s, until AS e, c AS v FROM states WHERE coalesce(is_on, 1) = 1
  UNION ALL
  SELECT resource, 1, {WINDOW_START}, min(time), arg_min(c, (time, event_type, c)) FROM caps GROUP BY resource, machine_id
  UNION ALL
  SELECT resource, 2, time, until, v FROM (
    SELECT job_id, task_index, time, event_type, coalesce(lead(time) OVER (PARTITION BY job_id, task_index ORDER BY time, event_type), {WINDOW_END}) AS until
    FROM (SELECT DISTINCT job_id, task_index, time, event_type FROM task_events WHERE event_type BETWEEN 1 AND 6))
  JOIN (SELECT job_id, task_index, 'cpu' AS resource, avg(cpu_request) AS v FROM task_events GROUP BY 1, 2
        UNION ALL SELECT job_id, task_index, 'mem', avg(memory_request) FROM task_events GROUP BY 1, 2) USING (job_id, task_index)
  WHERE event_type = 1
  UNION ALL SELECT 'cpu', 3, start_time, end_time, cpu_rate FROM task_usage
  UNION ALL SELECT 'mem', 3, start_time, end_time, canonical_memory_usage FROM task_usage),
shares AS (SELECT resource, hour, what, sum(v * ((least(e, hi) - greatest(s, lo)) / {US_PER_HOUR})) AS v
           FROM spans JOIN hours ON s < hi AND e > lo WHERE e > s GROUP BY ALL)
SELECT resource, hour, coalesce(max(v) FILTER (WHERE what = 1), 0) AS capacity, coalesce(max(v) FILTER (WHERE what = 2), 0) AS requested,
       coalesce(max(v) FILTER (WHERE what = 3), 0) AS used
FROM hours CROSS JOIN (VALUES ('cpu'), ('mem')) k(resource) LEFT JOIN shares USING (resource, hour) GROUP BY 1, 2
"""


def cluster_allocation_hourly_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return cluster_allocation_hourly(*[read_table(spark, trace_dir, t) for t in ("machine_events", "task_events", "task_usage")])
