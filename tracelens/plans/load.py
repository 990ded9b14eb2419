"""Machine load over time, and load at eviction time.

The usage timeline flattens overlapping task usage intervals into disjoint
per-machine intervals with the summed usage (a sweep line over signed
deltas, see :func:`tracelens.operators.sweep_timeline`).  Evictions are
counted by the same ordered pass per machine rather than by a range join,
which would compare every eviction with every interval of its machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import exact_mean, exact_mean_sql, pct, ratio, round_half_even_exact
from tracelens.operators import sweep_timeline
from tracelens.plans.jobs import store_parallel_lists, stored
from tracelens.schema import CAPACITY_USAGE, EVICT
from tracelens.sources.tables import read_table

INTENDED = "intended"
LITERAL = "literal"
LOAD_RESOURCES = ("cpu", "mem")


def usage_timeline(task_usage: DataFrame, resources: tuple[str, ...] = LOAD_RESOURCES,
                   points: DataFrame | None = None) -> DataFrame:
    """Disjoint per-machine usage intervals, per resource.

    Rows with a null value for a resource are ignored for that resource.
    Returns ``(resource, machine_id, start_time, end_time, usage)``; ``points``
    are counted as in :func:`tracelens.operators.sweep_timeline`.
    """
    entries = F.array(*[F.struct(F.lit(r).alias("resource"), F.col(CAPACITY_USAGE[r][1]).alias("value"))
                        for r in resources])
    rows = (task_usage.select("machine_id", "start_time", "end_time", F.inline(entries))
            .filter(F.col("value").isNotNull()))
    return sweep_timeline(rows, keys=["resource", "machine_id"], start="start_time",
                          end="end_time", value="value", out="usage", points=points)


def machine_capacity(machine_events: DataFrame, resources: tuple[str, ...] = LOAD_RESOURCES) -> DataFrame:
    """Mean non-null capacity over all of a machine's rows, per resource;
    machines without a positive capacity are left out."""
    per = machine_events.groupBy("machine_id").agg(
        *[exact_mean(CAPACITY_USAGE[r][0]).alias(r) for r in resources])
    entries = F.array(*[F.struct(F.lit(r).alias("resource"), F.col(r).alias("capacity")) for r in resources])
    return (per.select("machine_id", F.inline(entries))
            .filter(F.col("capacity") > 0))


def _loaded_intervals(machine_events: DataFrame, task_usage: DataFrame,
                      resources: tuple[str, ...], points: DataFrame | None = None) -> DataFrame:
    cap = machine_capacity(machine_events, resources)
    return (usage_timeline(task_usage, resources, points)
            .join(cap, ["resource", "machine_id"])
            .withColumn("utilization", F.col("usage") / F.col("capacity")))


def interval_evictions(machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame,
                       mode: str = INTENDED, resources: tuple[str, ...] = LOAD_RESOURCES) -> DataFrame:
    """Utilisation and eviction count of every usage interval of machines
    that have capacity, usage and at least one eviction.

    An eviction at ``t`` counts in the interval with ``start <= t < end``.
    In ``literal`` mode a machine whose earliest eviction precedes its first
    interval counts 0 everywhere.
    """
    if mode not in (INTENDED, LITERAL):
        raise ValueError(f"unknown mode {mode!r}")
    evictions = (task_events.filter((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull())
                 .select(F.explode(F.array(*[F.lit(r) for r in resources])).alias("resource"),
                         "machine_id", F.col("time").alias("t")))
    counted = F.col("n_points") if mode == INTENDED else F.when(F.col("early"), 0).otherwise(F.col("n_points"))
    return (_loaded_intervals(machine_events, task_usage, resources, evictions)
            .select("resource", "machine_id", "start_time", "end_time", "utilization",
                    counted.cast("long").alias("n_evictions")))


def eviction_curve_from_intervals(intervals: DataFrame) -> DataFrame:
    """Cumulative evictions by utilisation rounded to 0.001, per resource.

    After rounding, the curve has one row per distinct rounded utilisation,
    so the running sum per resource runs over a small table.
    """
    buckets = (intervals.groupBy("resource", round_half_even_exact(F.col("utilization"), 3).alias("utilization"))
               .agg(F.sum("n_evictions").cast("long").alias("n_evictions")))
    w = Window.partitionBy("resource").orderBy("utilization").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return buckets.withColumn("cum_evictions", F.sum("n_evictions").over(w).cast("long"))


def eviction_curve(machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame,
                   mode: str = INTENDED) -> DataFrame:
    """Cumulative evictions by machine utilisation at eviction time."""
    return eviction_curve_from_intervals(
        interval_evictions(machine_events, task_events, task_usage, mode))


def eviction_curve_clipped(curve: DataFrame) -> DataFrame:
    """The curve up to full utilisation (``utilization <= 1``), as plotted."""
    return curve.filter(F.col("utilization") <= 1.0)


def eviction_load_correlation(intervals: DataFrame) -> DataFrame:
    """Pearson correlation of interval utilisation and eviction count, and
    the eviction-weighted mean utilisation, per resource."""
    n = F.col("n_evictions").cast("double")
    agg = intervals.groupBy("resource").agg(
        F.count("*").alias("n_intervals"), F.sum("n_evictions").cast("long").alias("n_evictions"),
        F.var_pop("utilization").alias("vx"), F.var_pop(n).alias("vy"),
        F.covar_pop("utilization", n).alias("cxy"),
        F.sum(F.col("utilization") * n).alias("_wu"))
    corr = F.when((F.col("n_intervals") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
                  F.col("cxy") / (F.sqrt("vx") * F.sqrt("vy")))
    return agg.select("resource", "n_intervals", "n_evictions", corr.alias("corr"),
                      ratio("_wu", "n_evictions").alias("util_at_eviction"))


def machine_peak_utilization(machine_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Peak summed usage of each machine against its capacity, and when it
    was first reached."""
    ivl = _loaded_intervals(machine_events, task_usage, LOAD_RESOURCES)
    agg = ivl.groupBy("resource", "machine_id").agg(
        F.first("capacity").alias("capacity"),
        F.max(F.struct("usage", (-F.col("start_time")).alias("neg_start"))).alias("p"))
    return agg.select("resource", "machine_id", "capacity", F.col("p.usage").alias("peak_usage"),
                      (F.col("p.usage") / F.col("capacity")).alias("peak_utilization"),
                      (-F.col("p.neg_start")).alias("peak_start"))


def overcommitted_time(machine_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Busy time and time with summed usage above capacity, per machine."""
    ivl = _loaded_intervals(machine_events, task_usage, LOAD_RESOURCES)
    length = F.col("end_time") - F.col("start_time")
    agg = ivl.groupBy("resource", "machine_id").agg(
        F.sum(F.when(F.col("usage") > 0, length).otherwise(F.lit(0))).alias("busy_us"),
        F.sum(F.when(F.col("usage") > F.col("capacity"), length).otherwise(F.lit(0))).alias("over_us"))
    return agg.select("resource", "machine_id", "busy_us", "over_us",
                      pct("over_us", "busy_us").alias("over_pct"))


def machine_utilization_quantiles(machine_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Time-weighted median and 95th percentile of each machine's utilisation.

    A quantile is the smallest utilisation that the machine stays at or below
    for that share of its observed time, idle gaps included.
    """
    levels = (_loaded_intervals(machine_events, task_usage, LOAD_RESOURCES)
              .select("resource", "machine_id", "utilization", (F.col("end_time") - F.col("start_time")).alias("us")))
    machine = Window.partitionBy("resource", "machine_id")
    # In order of utilization, a row's sum takes in all rows of equal utilization:
    # they need no grouping, whose table would hold nearly every interval.
    shares = levels.select("resource", "machine_id", "utilization", F.sum("us").over(machine).alias("total"),
                           F.sum("us").over(machine.orderBy("utilization")).alias("upto"))
    exact = "decimal(20,0)"   # a hundred times the longest span exceeds a long

    def quantile(percent: int) -> Column:
        reached = 100 * F.col("upto").cast(exact) >= percent * F.col("total").cast(exact)
        return F.min(F.when(reached, F.col("utilization")))

    return shares.groupBy("resource", "machine_id").agg(
        F.max("total").alias("observed_us"), quantile(50).alias("p50_utilization"),
        quantile(95).alias("p95_utilization"))


_TIMELINE_SQL = f"""
WITH vals AS (
  SELECT 'cpu' AS resource, machine_id, start_time, end_time, floor(cpu_rate * 1e12 + 0.5)::BIGINT AS v
  FROM task_usage WHERE cpu_rate IS NOT NULL
  UNION ALL
  SELECT 'mem', machine_id, start_time, end_time, floor(canonical_memory_usage * 1e12 + 0.5)::BIGINT
  FROM task_usage WHERE canonical_memory_usage IS NOT NULL),
b AS (SELECT DISTINCT resource, machine_id, t FROM (
        SELECT resource, machine_id, start_time AS t FROM vals
        UNION ALL SELECT resource, machine_id, end_time FROM vals)),
iv AS (SELECT resource, machine_id, t AS start_time,
              lead(t) OVER (PARTITION BY resource, machine_id ORDER BY t) AS end_time FROM b),
timeline AS (
  SELECT iv.resource, iv.machine_id, iv.start_time, iv.end_time,
         coalesce(sum(v.v), 0)::DOUBLE / 1e12 AS usage
  FROM iv LEFT JOIN vals v ON v.resource = iv.resource AND v.machine_id = iv.machine_id
       AND v.start_time <= iv.start_time AND v.end_time >= iv.end_time
  WHERE iv.end_time IS NOT NULL
  GROUP BY 1, 2, 3, 4),
cap AS (
  SELECT machine_id, 'cpu' AS resource, {exact_mean_sql("cpus")} AS capacity FROM machine_events GROUP BY 1
  UNION ALL SELECT machine_id, 'mem', {exact_mean_sql("memory")} FROM machine_events GROUP BY 1),
loaded AS (
  SELECT t.*, c.capacity, t.usage / c.capacity AS utilization
  FROM timeline t JOIN cap c USING (resource, machine_id) WHERE c.capacity > 0),
ev AS (SELECT machine_id, time FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL),
counted AS (
  SELECT l.resource, l.machine_id, l.start_time, l.end_time, l.utilization,
         (SELECT count(*) FROM ev WHERE ev.machine_id = l.machine_id
            AND ev.time >= l.start_time AND ev.time < l.end_time) AS n
  FROM loaded l WHERE l.machine_id IN (SELECT machine_id FROM ev)),
early AS (
  SELECT c.resource, c.machine_id,
         (SELECT min(time) FROM ev WHERE ev.machine_id = c.machine_id) < min(c.start_time) AS is_early
  FROM counted c GROUP BY 1, 2),
ie AS (SELECT resource, machine_id, start_time, end_time, utilization, n::BIGINT AS n_evictions FROM counted),
ie_lit AS (SELECT c.resource, c.machine_id, start_time, end_time, utilization,
                  (CASE WHEN e.is_early THEN 0 ELSE n END)::BIGINT AS n_evictions
           FROM counted c JOIN early e USING (resource, machine_id))
"""

USAGE_TIMELINE_SQL = _TIMELINE_SQL + "SELECT resource, machine_id, start_time, end_time, usage FROM timeline"
INTERVAL_EVICTIONS_SQL = _TIMELINE_SQL + "SELECT * FROM ie"
INTERVAL_EVICTIONS_LITERAL_SQL = _TIMELINE_SQL + "SELECT * FROM ie_lit"
_CURVE = """
, curve AS (SELECT resource, printf('%.3f', utilization)::DOUBLE AS utilization,
                   sum(n_evictions)::BIGINT AS n_evictions FROM {src} GROUP BY 1, 2)
SELECT resource, utilization, n_evictions,
       sum(n_evictions) OVER (PARTITION BY resource ORDER BY utilization)::BIGINT AS cum_evictions
FROM curve"""
EVICTION_CURVE_SQL = _TIMELINE_SQL + _CURVE.format(src="ie")
EVICTION_CURVE_LITERAL_SQL = _TIMELINE_SQL + _CURVE.format(src="ie_lit")
EVICTION_CURVE_CLIPPED_SQL = "SELECT * FROM (" + EVICTION_CURVE_SQL + ") WHERE utilization <= 1"
EVICTION_LOAD_CORRELATION_SQL = _TIMELINE_SQL + """
SELECT resource, count(*)::BIGINT AS n_intervals, sum(n_evictions)::BIGINT AS n_evictions,
       CASE WHEN count(*) >= 2 AND var_pop(utilization) > 0 AND var_pop(n_evictions) > 0
            THEN corr(utilization, n_evictions) END AS corr,
       sum(utilization * n_evictions) / nullif(sum(n_evictions), 0) AS util_at_eviction
FROM ie GROUP BY 1"""
MACHINE_PEAK_UTILIZATION_SQL = _TIMELINE_SQL + """
SELECT resource, machine_id, any_value(capacity) AS capacity, max(usage) AS peak_usage,
       max(usage) / any_value(capacity) AS peak_utilization,
       arg_min(start_time, (-usage, start_time)) AS peak_start
FROM loaded GROUP BY 1, 2"""
OVERCOMMITTED_TIME_SQL = _TIMELINE_SQL + """
SELECT resource, machine_id,
       sum(CASE WHEN usage > 0 THEN end_time - start_time ELSE 0 END)::BIGINT AS busy_us,
       sum(CASE WHEN usage > capacity THEN end_time - start_time ELSE 0 END)::BIGINT AS over_us,
       100.0 * sum(CASE WHEN usage > capacity THEN end_time - start_time ELSE 0 END)
         / nullif(sum(CASE WHEN usage > 0 THEN end_time - start_time ELSE 0 END), 0) AS over_pct
FROM loaded GROUP BY 1, 2"""

MACHINE_UTILIZATION_QUANTILES_SQL = _TIMELINE_SQL + """
, shares AS (
  SELECT resource, machine_id, utilization,
         sum(end_time - start_time) OVER (PARTITION BY resource, machine_id ORDER BY utilization) AS upto,
         sum(end_time - start_time) OVER (PARTITION BY resource, machine_id) AS total
  FROM loaded)
SELECT resource, machine_id, max(total)::BIGINT AS observed_us,
       min(utilization) FILTER (WHERE 100 * upto >= 50 * total) AS p50_utilization,
       min(utilization) FILTER (WHERE 100 * upto >= 95 * total) AS p95_utilization
FROM shares GROUP BY 1, 2"""


def _three(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, d, "machine_events"), read_table(spark, d, "task_events"),
            read_table(spark, d, "task_usage"))


def usage_timeline_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return usage_timeline(read_table(spark, trace_dir, "task_usage"))


def interval_evictions_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return interval_evictions(*_three(spark, trace_dir), INTENDED)


def interval_evictions_literal_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return interval_evictions(*_three(spark, trace_dir), LITERAL)


def eviction_curve_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Eviction curve; per resource the sorted utilisation and cumulative
    count lists are stored as a record."""
    df = eviction_curve(*_three(spark, trace_dir), INTENDED)
    return stored(spark, "eviction_curve", df,
                  store_parallel_lists("resource", "utilization", ["cum_evictions"]))


def eviction_curve_literal_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return eviction_curve(*_three(spark, trace_dir), LITERAL)


def eviction_curve_clipped_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return eviction_curve_clipped(eviction_curve(*_three(spark, trace_dir), INTENDED))


def eviction_load_correlation_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return eviction_load_correlation(interval_evictions(*_three(spark, trace_dir), INTENDED))


def machine_peak_utilization_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machine_peak_utilization(read_table(spark, trace_dir, "machine_events"),
                                    read_table(spark, trace_dir, "task_usage"))


def overcommitted_time_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return overcommitted_time(read_table(spark, trace_dir, "machine_events"),
                              read_table(spark, trace_dir, "task_usage"))


def machine_utilization_quantiles_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machine_utilization_quantiles(read_table(spark, trace_dir, "machine_events"),
                                         read_table(spark, trace_dir, "task_usage"))
