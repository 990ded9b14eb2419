"""What may have caused an eviction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import exact_mean, exact_mean_sql
from tracelens.operators import from_fixed_point, greatest_near, to_fixed_point
from tracelens.schema import CAPACITY_USAGE, EVICT, MACHINE_REMOVE, SCHEDULE, TASK_KEY
from tracelens.sources.tables import read_table

NEAR_US = 300_000_000
EVICTION_KEY = ["machine_id", *TASK_KEY, "time"]


def eviction_causes(machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame, gap: int = NEAR_US) -> DataFrame:
    """One row per eviction, with the causes that apply (several, or none).

    ``machine_removed``: its machine was removed at most ``gap`` before or after.
    ``preempted``: another task of higher priority started there in that time.
    ``overloaded``: the tasks on the machine used more CPU or memory than it has.
    """
    evictions = (task_events.filter((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull())
                 .groupBy(*EVICTION_KEY).agg(F.max("priority").alias("priority")))
    removals = machine_events.filter(F.col("event_type") == MACHINE_REMOVE).select(
        "machine_id", "time", F.lit("removal").alias("kind"), F.lit(0).cast("long").alias("rank"),
        *[F.lit(None).cast("long").alias(c) for c in TASK_KEY])
    starts = task_events.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull()).select(
        "machine_id", "time", F.lit("start").alias("kind"), F.col("priority").alias("rank"), *TASK_KEY)
    near = greatest_near(evictions.select("*", F.explode(F.array(F.lit("removal"), F.lit("start"))).alias("kind")),
                         removals.unionByName(starts), keys=["machine_id", "kind"], time="time", within=gap,
                         value="rank", owner=list(TASK_KEY))
    is_removal = F.col("kind") == "removal"
    found = near.select(*EVICTION_KEY, "priority", (is_removal & F.col("near").isNotNull()).alias("machine_removed"),
                        (~is_removal & (F.col("near") > F.col("priority"))).alias("preempted"), F.lit(False).alias("overloaded"))
    loaded = _overloaded(evictions, machine_events, task_usage).select(
        *EVICTION_KEY, "priority", F.lit(False).alias("machine_removed"), F.lit(False).alias("preempted"), "overloaded")
    causes = ("machine_removed", "preempted", "overloaded")
    return (found.unionByName(loaded).groupBy(*EVICTION_KEY, "priority")
            .agg(*[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in causes]))


def _overloaded(evictions: DataFrame, machine_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """``evictions`` with ``overloaded``, judged by the usage that covers ``start < time <= end``."""
    used = {r: F.coalesce(to_fixed_point(F.col(c)), F.lit(0)) for r, (_, c) in CAPACITY_USAGE.items()}
    changes = (task_usage.filter(F.col("end_time") > F.col("start_time"))
               .select("machine_id", F.inline(F.array(
                   F.struct(F.col("start_time").alias("t"), *[v.alias(r) for r, v in used.items()]),
                   F.struct(F.col("end_time").alias("t"), *[(-v).alias(r) for r, v in used.items()]))))
               .groupBy("machine_id", "t").agg(*[F.sum(r).alias(r) for r in used]))
    # Usage that starts at the eviction does not count yet, usage that ends there still does.
    both = changes.unionByName(evictions.withColumn("t", F.col("time") - 1), allowMissingColumns=True)
    upto = Window.partitionBy("machine_id").orderBy("t", F.col("time").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = both.select(*evictions.columns, *[from_fixed_point(F.sum(r).over(upto)).alias(r) for r in used]).filter("time IS NOT NULL")
    capacity = machine_events.groupBy("machine_id").agg(*[exact_mean(c).alias(f"max_{r}") for r, (c, _) in CAPACITY_USAGE.items()])
    over = [F.coalesce((F.col(f"max_{r}") > 0) & (F.col(r) > F.col(f"max_{r}")), F.lit(False)) for r in used]
    return summed.join(capacity, "machine_id", "left").select(*evictions.columns, (over[0] | over[1]).alias("overloaded"))


EVICTION_CAUSES_SQL = f"""
WITH evictions AS (
  SELECT machine_id, job_id, task_index, time, max(priority) AS priority FROM task_events
  WHERE event_type = 2 AND machine_id IS NOT NULL GROUP BY ALL),
capacity AS (SELECT machine_id, {exact_mean_sql('cpus')} AS cpus, {exact_mean_sql('memory')} AS memory FROM machine_events GROUP BY 1),
used AS (
  SELECT e.machine_id, e.time, sum(cpu_rate::DECIMAL(28, 12)) AS cpu, sum(canonical_memory_usage::DECIMAL(28, 12)) AS mem
  FROM (SELECT DISTINCT machine_id, time FROM evictions) e JOIN task_usage u
       ON u.machine_id = e.machine_id AND start_time < e.time AND e.time <= end_time GROUP BY ALL)
SELECT e.*,
  EXISTS (FROM machine_events m WHERE m.machine_id = e.machine_id AND event_type = 1
          AND abs(m.time::HUGEINT - e.time) <= {NEAR_US}) AS machine_removed,
  EXISTS (FROM task_events s WHERE s.machine_id = e.machine_id AND event_type = 1 AND s.priority > e.priority
          AND (s.job_id <> e.job_id OR s.task_index <> e.task_index) AND abs(s.time::HUGEINT - e.time) <= {NEAR_US}) AS preempted,
  coalesce(cpus > 0 AND cpu::DOUBLE > cpus, false) OR coalesce(memory > 0 AND mem::DOUBLE > memory, false) AS overloaded
FROM evictions e LEFT JOIN used USING (machine_id, time) LEFT JOIN capacity USING (machine_id)
"""


def eviction_causes_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return eviction_causes(*[read_table(spark, trace_dir, t) for t in ("machine_events", "task_events", "task_usage")])
