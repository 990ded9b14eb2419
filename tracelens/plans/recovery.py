"""Failure recovery: how long failed tasks wait to be rescheduled, and
whether they move to another machine.

A task's rows are ordered by ``(time, event_type, machine_id as text)``
inside a window partitioned by task, so each task is one small sorted group
and adjacent pairs come from ``lead``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions import machine_id_text, pct
from tracelens.operators import with_next
from tracelens.plans.jobs import store_scalar, stored
from tracelens.schema import FAIL, SCHEDULE, TASK_KEY
from tracelens.sources.tables import read_table

INTENDED = "intended"
LITERAL = "literal"

_REQUIRED = ["job_id", "task_index", "time", "event_type", "machine_id"]


def task_transitions(task_events: DataFrame, mode: str = INTENDED) -> DataFrame:
    """One row per reschedule: task, time of the earlier row, delay, machine change.

    ``intended``: FAIL and SCHEDULE rows; each FAIL directly followed by a
    SCHEDULE is a reschedule.  ``literal``: rows of task indexes 1 and 3, all
    event types; every adjacent pair whose event type differs counts.
    """
    rows = task_events.select(*_REQUIRED, "scheduling_class").dropna(subset=_REQUIRED)
    if mode == INTENDED:
        rows = rows.filter(F.col("event_type").isin(FAIL, SCHEDULE))
    elif mode == LITERAL:
        rows = rows.filter(F.col("task_index").isin(1, 3))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    order = [F.col("time"), F.col("event_type"), machine_id_text("machine_id"),
             F.col("scheduling_class")]
    paired = with_next(rows, keys=list(TASK_KEY), order=order,
                       cols=["time", "event_type", "machine_id"])
    if mode == INTENDED:
        keep = (F.col("event_type") == FAIL) & (F.col("next_event_type") == SCHEDULE)
    else:
        keep = F.col("next_event_type").isNotNull() & (F.col("next_event_type") != F.col("event_type"))
    return paired.filter(keep).select(
        *TASK_KEY, "time", "scheduling_class",
        (F.col("next_time") - F.col("time")).alias("delay_us"),
        (F.col("machine_id") != F.col("next_machine_id")).cast("int").alias("machine_changed"))


def _recovery_stats(transitions: DataFrame, group: list[str]) -> DataFrame:
    agg = transitions.groupBy(*group).agg(
        F.count("*").alias("n"), F.sum("machine_changed").cast("long").alias("n_changed"),
        F.avg("delay_us").alias("mean_us"), F.stddev_pop("delay_us").alias("stddev_us"),
        F.min("delay_us").alias("min_us"), F.max("delay_us").alias("max_us"))
    return agg.select(*group, "n", F.coalesce("n_changed", F.lit(0)).cast("long").alias("n_changed"),
                      pct("n_changed", "n").alias("changed_pct"),
                      "mean_us", "stddev_us", "min_us", "max_us")


def failure_recovery(task_events: DataFrame, mode: str = INTENDED) -> DataFrame:
    """Reschedule count, machine-change share and delay statistics (one row)."""
    return _recovery_stats(task_transitions(task_events, mode), [])


def reschedule_delay_by_class(task_events: DataFrame) -> DataFrame:
    """:func:`failure_recovery` per scheduling class of the failed task's row."""
    return _recovery_stats(task_transitions(task_events, INTENDED), ["scheduling_class"])


def reschedule_delay_quantiles(task_events: DataFrame,
                               quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate reschedule-delay quantiles with an exact count.

    ``percentile_approx`` keeps a mergeable quantile summary per partition,
    so the delays are never sorted globally; with ``accuracy`` 10,000 the rank
    error is at most 0.01% of the count.
    """
    delays = task_transitions(task_events, INTENDED)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = delays.agg(F.count("*").alias("n"),
                     F.percentile_approx("delay_us", qs, accuracy).alias("v"))
    nulls = F.array(*[F.lit(None).cast("long") for _ in quantiles])
    pairs = F.arrays_zip(qs.alias("quantile"), F.coalesce("v", nulls).alias("delay_us"))
    return (agg.select("n", F.explode(pairs).alias("e"))
            .select(F.col("e.quantile").alias("quantile"), "n",
                    F.col("e.delay_us").cast("long").alias("delay_us")))


_TRANSITIONS_SQL = """
WITH r AS (
  SELECT job_id, task_index, time, event_type, machine_id, scheduling_class,
         lead(time) OVER w AS nt, lead(event_type) OVER w AS ne, lead(machine_id) OVER w AS nm
  FROM task_events
  WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND time IS NOT NULL
    AND event_type IS NOT NULL AND machine_id IS NOT NULL AND {filter}
  WINDOW w AS (PARTITION BY job_id, task_index
               ORDER BY time, event_type, machine_id::VARCHAR, scheduling_class NULLS FIRST))
, tr AS (SELECT job_id, task_index, time, scheduling_class, nt - time AS delay_us,
               (machine_id <> nm)::INTEGER AS machine_changed FROM r WHERE {pair})
"""
_INTENDED_TR = _TRANSITIONS_SQL.format(filter="event_type IN (1, 3)", pair="event_type = 3 AND ne = 1")
_LITERAL_TR = _TRANSITIONS_SQL.format(filter="task_index IN (1, 3)", pair="ne IS NOT NULL AND ne <> event_type")
_STATS = """
SELECT count(*)::BIGINT AS n, coalesce(sum(machine_changed), 0)::BIGINT AS n_changed,
       100.0 * sum(machine_changed) / nullif(count(*), 0) AS changed_pct,
       avg(delay_us) AS mean_us, stddev_pop(delay_us) AS stddev_us,
       min(delay_us)::BIGINT AS min_us, max(delay_us)::BIGINT AS max_us
FROM tr"""

TASK_TRANSITIONS_SQL = _INTENDED_TR + "SELECT job_id, task_index, time, delay_us, machine_changed FROM tr"
TASK_TRANSITIONS_LITERAL_SQL = _LITERAL_TR + "SELECT job_id, task_index, time, delay_us, machine_changed FROM tr"
FAILURE_RECOVERY_SQL = _INTENDED_TR + _STATS
FAILURE_RECOVERY_LITERAL_SQL = _LITERAL_TR + _STATS
RESCHEDULE_DELAY_BY_CLASS_SQL = _INTENDED_TR + """
SELECT scheduling_class, count(*)::BIGINT AS n, sum(machine_changed)::BIGINT AS n_changed,
       100.0 * sum(machine_changed) / count(*) AS changed_pct,
       avg(delay_us) AS mean_us, stddev_pop(delay_us) AS stddev_us,
       min(delay_us)::BIGINT AS min_us, max(delay_us)::BIGINT AS max_us
FROM tr GROUP BY scheduling_class"""


def task_transitions_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return task_transitions(read_table(spark, trace_dir, "task_events"), INTENDED).drop("scheduling_class")


def task_transitions_literal_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return task_transitions(read_table(spark, trace_dir, "task_events"), LITERAL).drop("scheduling_class")


def failure_recovery_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Reschedule statistics; the machine-change percentage is stored as a record."""
    df = failure_recovery(read_table(spark, trace_dir, "task_events"), INTENDED)
    return stored(spark, "failure_recovery", df, store_scalar("changed_pct"))


def failure_recovery_literal_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return failure_recovery(read_table(spark, trace_dir, "task_events"), LITERAL)


def reschedule_delay_by_class_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return reschedule_delay_by_class(read_table(spark, trace_dir, "task_events"))


def reschedule_delay_quantiles_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return reschedule_delay_quantiles(read_table(spark, trace_dir, "task_events"))
