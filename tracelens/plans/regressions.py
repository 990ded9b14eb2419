"""Recurring jobs that became slower or costlier."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.schema import AFTER_WINDOW, FINISH, SCHEDULE, US_PER_SECOND, WINDOW_START
from tracelens.session import ship_package
from tracelens.sources.tables import read_table


class RunningMedian:
    """The lower median of the values added so far, in two heaps."""

    def __init__(self):
        self.low, self.high = [], []       # the lower half, negated, holds the median on top

    def add(self, value) -> None:
        if len(self.low) > len(self.high):
            heappush(self.high, -heappushpop(self.low, -value))
        else:
            heappush(self.low, -heappushpop(self.high, value))

    def value(self):
        return -self.low[0]


def _compare(batches: Iterator) -> Iterator:
    """Rows in order of name and start, with the medians of the earlier rows of their name."""
    name, start, waiting = None, None, []
    for batch in batches:
        compared = []
        for row in batch.itertuples(index=False):
            if row.logical_job_name != name:
                name, start, waiting, n = row.logical_job_name, row.start, [], 0
                medians = RunningMedian(), RunningMedian()
            elif row.start > start:        # jobs that start together don't precede each other
                for values in waiting:
                    for median, value in zip(medians, values):
                        median.add(value)
                start, n, waiting = row.start, n + len(waiting), []
            waiting.append((row.duration_us, row.cpu_seconds))
            compared.append((n, medians[0].value(), medians[1].value()) if n else (0, 0, 0.0))
        yield batch.drop(columns="start").assign(**dict(zip(("n_earlier", "typical_duration_us", "typical_cpu_seconds"), zip(*compared))))


def finished_jobs(job_events: DataFrame) -> DataFrame:
    """Name, start and duration of the named jobs that started in the window and finished.
    A job's name is its least non-null one."""
    times = job_events.groupBy("job_id", "event_type", "time").agg(F.min("logical_job_name").alias("name"))
    of_job = Window.partitionBy("job_id")
    started = times.withColumn("start", F.min(F.when(F.col("event_type") == SCHEDULE, F.col("time"))).over(of_job))
    finish = F.when((F.col("event_type") == FINISH) & (F.col("time") >= F.col("start")), F.col("time"))
    return (started.groupBy("job_id", "start").agg(F.min("name").alias("logical_job_name"), F.min(finish).alias("end"))
            .filter((F.col("start") >= WINDOW_START) & (F.col("end") < AFTER_WINDOW) & F.col("logical_job_name").isNotNull())
            .select("job_id", "logical_job_name", "start", (F.col("end") - F.col("start")).alias("duration_us")))


def recurring_job_regressions(job_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Every finished run of a recurring job beside the medians of the runs before it.

    The runs of one name are read in order by one task, which keeps two numbers
    for each of them.
    """
    ship_package(job_events.sparkSession)
    seconds = (F.col("end_time") - F.col("start_time")) / US_PER_SECOND
    used = (task_usage.filter(F.col("end_time") > F.col("start_time")).groupBy("job_id")
            .agg(F.sum(F.col("cpu_rate") * seconds).alias("cpu_seconds")))
    jobs = finished_jobs(job_events).join(used, "job_id", "left").select(
        "job_id", "logical_job_name", "start", "duration_us", F.coalesce("cpu_seconds", F.lit(0.0)).alias("cpu_seconds"))
    compared = jobs.repartition("logical_job_name").sortWithinPartitions("logical_job_name", "start").mapInPandas(
        _compare, "job_id long, logical_job_name string, duration_us long, cpu_seconds double, "
                  "n_earlier long, typical_duration_us long, typical_cpu_seconds double")
    return compared.filter("n_earlier > 0").select("job_id", "logical_job_name", "n_earlier", "duration_us", "typical_duration_us",
                                                   "cpu_seconds", "typical_cpu_seconds")


RECURRING_JOB_REGRESSIONS_SQL = f"""
WITH starts AS (SELECT job_id, min(logical_job_name) AS name, min(time) FILTER (WHERE event_type = 1) AS start FROM job_events GROUP BY 1),
jobs AS (
  SELECT job_id, any_value(name) AS name, any_value(start) AS start, min(time) - any_value(start) AS duration_us
  FROM starts JOIN job_events USING (job_id) WHERE event_type = 4 AND time >= start AND name IS NOT NULL GROUP BY 1
  HAVING any_value(start) >= {WINDOW_START} AND min(time) < {AFTER_WINDOW}),
used AS (SELECT job_id, sum(cpu_rate * (end_time - start_time) / 1e6) AS cpu FROM task_usage WHERE end_time > start_time GROUP BY 1),
runs AS (SELECT jobs.*, coalesce(cpu, 0) AS cpu_seconds FROM jobs LEFT JOIN used USING (job_id))
SELECT r.job_id, r.name AS logical_job_name, count(*) AS n_earlier, r.duration_us, r.cpu_seconds,
       list_sort(list(p.duration_us))[(count(*) + 1) // 2] AS typical_duration_us,
       list_sort(list(p.cpu_seconds))[(count(*) + 1) // 2] AS typical_cpu_seconds
FROM runs r JOIN runs p ON p.name = r.name AND p.start < r.start GROUP BY r.job_id, r.name, r.duration_us, r.cpu_seconds
"""


def recurring_job_regressions_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return recurring_job_regressions(read_table(spark, trace_dir, "job_events"), read_table(spark, trace_dir, "task_usage"))
