"""Sketch-based distinct counts for very large traces.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): each
partition builds a fixed-size sketch that merges map-side, so no distinct
key crosses the shuffle.  With ``lg_k`` 14 the relative standard error is
about 0.8%, and below a few hundred distinct values the sketch still holds
the exact coupons, so small counts come out exact.  Event counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions import trace_day
from tracelens.schema import AFTER_WINDOW, WINDOW_START
from tracelens.sources.tables import read_table

LG_K = 14


def approx_distinct(col: Column, lg_k: int = LG_K) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def task_key(prefix: str = "") -> Column:
    """A task's identity as one sketchable value."""
    return F.concat_ws(":", F.col(prefix + "job_id").cast("string"), F.col(prefix + "task_index").cast("string"))


def approx_class_distribution(job_events: DataFrame, task_events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Exact event counts and estimated distinct jobs and tasks per class."""
    jobs = job_events.groupBy("scheduling_class").agg(
        F.count("*").alias("n_events"), approx_distinct(F.col("job_id"), lg_k).alias("n_entities"))
    tasks = task_events.groupBy("scheduling_class").agg(
        F.count("*").alias("n_events"), approx_distinct(task_key(), lg_k).alias("n_entities"))
    return (jobs.select(F.lit("job").alias("entity"), "*")
            .unionByName(tasks.select(F.lit("task").alias("entity"), "*")))


def approx_daily_activity(task_events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Exact events and estimated distinct users, jobs and tasks per trace day."""
    rows = task_events.filter((F.col("time") >= WINDOW_START) & (F.col("time") < AFTER_WINDOW))
    return rows.groupBy(trace_day("time").alias("day")).agg(
        F.count("*").alias("n_events"),
        approx_distinct(F.col("user"), lg_k).alias("n_users"),
        approx_distinct(F.col("job_id"), lg_k).alias("n_jobs"),
        approx_distinct(task_key(), lg_k).alias("n_tasks"))


def approx_class_distribution_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return approx_class_distribution(read_table(spark, trace_dir, "job_events"),
                                     read_table(spark, trace_dir, "task_events"))


def approx_daily_activity_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return approx_daily_activity(read_table(spark, trace_dir, "task_events"))
