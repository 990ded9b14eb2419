"""Task runs: where each attempt of a task ran, from when to when, and how it ended.

The event log is cut into runs by one ordered pass per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import pct, ratio
from tracelens.operators import keyed_running_sum, latest_before
from tracelens.plans.jobs import as_table
from tracelens.schema import AFTER_WINDOW, EVICT, FAIL, LOST, SCHEDULE, TASK_KEY, US_PER_SECOND, WINDOW_END, WINDOW_START
from tracelens.sources.tables import read_table


def task_runs(task_events: DataFrame) -> DataFrame:
    """One row per run of a task, numbered from 1 in time order.

    Every distinct time of a SCHEDULE row starts a run.  The task's next row that
    starts or ends a run, by time and event type, ends this one if it is an end
    event; otherwise the run has neither end time nor end event.  Machine,
    class and priority are the greatest non-null ones of the rows at its start.
    """
    marks = (task_events.filter(F.col("event_type").between(SCHEDULE, LOST))
             .select(*TASK_KEY, "time", "event_type", "machine_id", "scheduling_class", "priority")
             .repartition(*TASK_KEY)   # serves the grouping and the pass alike
             .groupBy(*TASK_KEY, "time", "event_type")
             .agg(*[F.max(c).alias(c) for c in ("machine_id", "scheduling_class", "priority")]))
    in_order = Window.partitionBy(*TASK_KEY).orderBy("time", "event_type")
    starts = F.col("event_type") == SCHEDULE
    following = F.lead(F.struct("time", "event_type")).over(in_order)
    runs = (marks.select("*", F.sum(starts.cast("long")).over(in_order).alias("run"), following.alias("following"))
            .filter(starts))
    ended = F.col("following.event_type") != SCHEDULE
    return runs.select(*TASK_KEY, "run", "machine_id", "scheduling_class", "priority", F.col("time").alias("start_time"),
                       F.when(ended, F.col("following.time")).alias("end_time"),
                       F.when(ended, F.col("following.event_type")).alias("end_event"))


def wasted_compute(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """CPU and memory seconds consumed by runs of each class and way to end.

    Usage belongs to its task's latest run at its start.  Usage before any run
    is kept, with neither class nor end.
    """
    seconds = F.greatest(F.col("end_time") - F.col("start_time"), F.lit(0)) / US_PER_SECOND
    used = task_usage.select(*TASK_KEY, "start_time", (F.col("cpu_rate") * seconds).alias("cpu"),
                             (F.col("canonical_memory_usage") * seconds).alias("mem"))
    runs = task_runs(task_events).select(*TASK_KEY, F.col("start_time").alias("t"), F.struct("scheduling_class", "end_event").alias("run"))
    merged = latest_before(used, runs, keys=list(TASK_KEY), time="start_time", out="run")
    totals = (merged.groupBy(F.col("run.scheduling_class").alias("scheduling_class"), F.col("run.end_event").alias("end_event"))
              .agg(F.sum(F.col("is_state").cast("long")).alias("n_runs"),
                   F.coalesce(F.sum("cpu"), F.lit(0.0)).alias("cpu_seconds"),
                   F.coalesce(F.sum("mem"), F.lit(0.0)).alias("mem_seconds")))
    of_class = F.sum("cpu_seconds").over(Window.partitionBy("scheduling_class"))
    return totals.withColumn("cpu_pct", pct(F.col("cpu_seconds"), of_class))


def run_survival(task_events: DataFrame, bucket_us: int = 10 * US_PER_SECOND) -> DataFrame:
    """Share of runs not yet evicted after a given time, per scheduling class.

    The Kaplan-Meier estimate over the runs that start in the observation
    window.  A run that ends otherwise, or not within the window, is censored:
    it counts as at risk for as long as it was seen.  Running counts and products
    go through buckets of ``bucket_us`` of run time, so no class is handled by
    one task.
    """
    next_start = F.lead("start_time").over(Window.partitionBy(*TASK_KEY).orderBy("start_time"))
    stop = F.coalesce("end_time", next_start, F.lit(AFTER_WINDOW))
    seen = (task_runs(task_events).select("scheduling_class", "start_time", "end_event", stop.alias("stop"))
            .filter((F.col("start_time") >= WINDOW_START) & (F.col("start_time") < WINDOW_END)))
    evicted = (F.col("stop") < WINDOW_END) & F.col("end_event").eqNullSafe(EVICT)
    stops = (seen.groupBy("scheduling_class", (F.least("stop", F.lit(WINDOW_END)) - F.col("start_time")).alias("duration_us"))
             .agg(F.count("*").alias("n"), F.sum(evicted.cast("long")).alias("n_evicted")))
    # Longer runs are still at risk, so runs are counted from the longest down.
    counted = keyed_running_sum(stops.withColumn("left", -F.col("duration_us")), keys=["scheduling_class"],
                                order="left", values=["n"], bucket_width=bucket_us)
    at_risk = counted.filter("n_evicted > 0").select("scheduling_class", "duration_us", F.col("n_cum").alias("n_at_risk"), "n_evicted")
    share = F.col("n_evicted") / F.col("n_at_risk")
    # The share is 1 only where the last runs at risk are evicted.
    logs = at_risk.withColumn("log", F.when(share < 1, F.log1p(-share)).otherwise(F.lit(0.0)))
    summed = keyed_running_sum(logs, keys=["scheduling_class"], order="duration_us", values=["log"], bucket_width=bucket_us)
    return summed.select("scheduling_class", "duration_us", "n_at_risk", "n_evicted",
                         F.when(share < 1, F.exp("log_cum")).otherwise(F.lit(0.0)).alias("survival"))


def failure_prone_machines(task_events: DataFrame) -> DataFrame:
    """Failed runs per machine, beside the number expected of the same jobs' runs.

    Each run counts with the share of its job's runs that failed anywhere in the
    cluster, so a machine is not blamed for the jobs it was given.
    """
    per_job = (task_runs(task_events).groupBy("job_id", "machine_id")
               .agg(F.count("*").alias("n_runs"), F.sum(F.col("end_event").eqNullSafe(FAIL).cast("long")).alias("n_failed")))
    of_job = Window.partitionBy("job_id")      # one row per machine that the job ran on
    expected = F.col("n_runs") * F.sum("n_failed").over(of_job) / F.sum("n_runs").over(of_job)
    return (per_job.withColumn("expected", expected).filter(F.col("machine_id").isNotNull()).groupBy("machine_id")
            .agg(F.sum("n_runs").alias("n_runs"), F.sum("n_failed").alias("n_failed"), F.sum("expected").alias("expected_failures"))
            .withColumn("ratio", ratio("n_failed", "expected_failures")))


TASK_RUNS_SQL = """
WITH starts AS (
  SELECT job_id, task_index, time AS start_time, max(machine_id) AS machine_id,
         max(scheduling_class) AS scheduling_class, max(priority) AS priority,
         lead(time) OVER (PARTITION BY job_id, task_index ORDER BY time) AS next_start,
         row_number() OVER (PARTITION BY job_id, task_index ORDER BY time)::BIGINT AS run
  FROM task_events WHERE event_type = 1 GROUP BY 1, 2, 3),
ends AS (SELECT DISTINCT job_id, task_index, time, event_type FROM task_events WHERE event_type BETWEEN 2 AND 6)
SELECT s.job_id, s.task_index, run, any_value(machine_id) AS machine_id, any_value(scheduling_class) AS scheduling_class,
       any_value(priority) AS priority, start_time, min(e.time) AS end_time,
       arg_min(e.event_type, (e.time, e.event_type)) AS end_event
FROM starts s LEFT JOIN ends e ON e.job_id = s.job_id AND e.task_index = s.task_index AND e.time >= start_time
     AND (next_start IS NULL OR e.time < next_start)
GROUP BY s.job_id, s.task_index, run, start_time
"""
WASTED_COMPUTE_SQL = f"""
WITH runs AS ({TASK_RUNS_SQL}),
usage AS (
  SELECT r.scheduling_class, r.end_event, 0 AS n,
         CASE WHEN u.end_time > u.start_time THEN (u.end_time - u.start_time) / 1e6 ELSE 0 END AS seconds,
         cpu_rate AS cpu, canonical_memory_usage AS mem
  FROM task_usage u ASOF LEFT JOIN runs r
       ON u.job_id = r.job_id AND u.task_index = r.task_index AND u.start_time >= r.start_time),
both_ AS (SELECT * FROM usage UNION ALL SELECT scheduling_class, end_event, 1, 0, 0, 0 FROM runs),
totals AS (SELECT scheduling_class, end_event, sum(n)::BIGINT AS n_runs, coalesce(sum(cpu * seconds), 0) AS cpu_seconds,
                  coalesce(sum(mem * seconds), 0) AS mem_seconds FROM both_ GROUP BY 1, 2)
SELECT *, 100 * cpu_seconds / nullif(sum(cpu_seconds) OVER (PARTITION BY scheduling_class), 0) AS cpu_pct FROM totals
"""
RUN_SURVIVAL_SQL = f"""
WITH runs AS ({TASK_RUNS_SQL}),
stops AS (SELECT scheduling_class, start_time, end_event,
                 coalesce(end_time, lead(start_time) OVER (PARTITION BY job_id, task_index ORDER BY start_time)) AS stop FROM runs),
seen AS (SELECT scheduling_class, coalesce(stop < {WINDOW_END} AND end_event = 2, false) AS evicted,
                least(coalesce(stop, {WINDOW_END}), {WINDOW_END}) - start_time AS duration_us
         FROM stops WHERE start_time >= {WINDOW_START} AND start_time < {WINDOW_END}),
steps AS (SELECT scheduling_class, duration_us, sum(count(*)) OVER (PARTITION BY scheduling_class ORDER BY duration_us DESC)::BIGINT
                 AS n_at_risk, count(*) FILTER (WHERE evicted) AS n_evicted FROM seen GROUP BY 1, 2)
SELECT scheduling_class, duration_us, n_at_risk, n_evicted,
       product(1 - n_evicted / n_at_risk) OVER (PARTITION BY scheduling_class ORDER BY duration_us) AS survival
FROM steps WHERE n_evicted > 0
"""
FAILURE_PRONE_MACHINES_SQL = f"""
WITH runs AS ({TASK_RUNS_SQL}),
judged AS (SELECT machine_id, coalesce(end_event = 3, false)::INT AS failed,
                  avg(coalesce(end_event = 3, false)::INT) OVER (PARTITION BY job_id) AS share FROM runs)
SELECT machine_id, count(*) AS n_runs, sum(failed)::BIGINT AS n_failed, sum(share) AS expected_failures,
       sum(failed) / nullif(sum(share), 0) AS ratio
FROM judged WHERE machine_id IS NOT NULL GROUP BY 1
"""


def task_runs_job(spark: SparkSession, trace_dir: str, table: str | None = None) -> DataFrame:
    """Write the runs as a table, at ``table`` or in a new shared folder, and return it."""
    return as_table(spark, task_runs(read_table(spark, trace_dir, "task_events")), "task_runs", table)


def wasted_compute_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return wasted_compute(read_table(spark, trace_dir, "task_events"), read_table(spark, trace_dir, "task_usage"))


def run_survival_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return run_survival(read_table(spark, trace_dir, "task_events"))


def failure_prone_machines_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return failure_prone_machines(read_table(spark, trace_dir, "task_events"))
