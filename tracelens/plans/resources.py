"""Requested against used resources, and usage summaries.

Per-task means are aggregated on each side before the join, so the join
sees one row per task and per side: the service job that holds a tenth of
all usage rows is already reduced by partial aggregation before any
shuffle, and the join itself is skew-free.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import exact_mean, exact_mean_sql, ratio, round_half_even_exact, round_half_up, trace_hour
from tracelens.plans.jobs import store_parallel_lists, stored
from tracelens.plans.machines import machine_platforms
from tracelens.plans.scheduling import first_class
from tracelens.schema import REQUEST_USAGE, TASK_KEY, US_PER_SECOND
from tracelens.sources.tables import read_table

RESOURCES = ("cpu", "mem", "disk")


def task_requests(task_events: DataFrame) -> DataFrame:
    """Per task: mean request of each resource over its event rows and its
    user (least non-null value).

    Requests become keys, often after rounding, so their means are exact: no
    order of the rows moves a task to another key.
    """
    return task_events.groupBy(*TASK_KEY).agg(
        F.min("user").alias("user"),
        *[exact_mean(req).alias(f"{r}_request") for r, (req, _) in REQUEST_USAGE.items()])


def task_usage_means(task_usage: DataFrame, mean: Callable[[str], Column] = F.avg) -> DataFrame:
    """Per task: mean usage of each resource over its usage rows."""
    return task_usage.groupBy(*TASK_KEY).agg(
        *[mean(use).alias(f"{r}_used") for r, (_, use) in REQUEST_USAGE.items()])


def request_usage_pairs(task_events: DataFrame, task_usage: DataFrame,
                        resources: tuple[str, ...] = RESOURCES,
                        used_mean: Callable[[str], Column] = F.avg) -> DataFrame:
    """Long table ``(job_id, task_index, resource, request, used)`` over tasks
    present in both tables; either value may be null."""
    joined = task_requests(task_events).join(task_usage_means(task_usage, used_mean), list(TASK_KEY))
    entries = F.array(*[F.struct(F.lit(r).alias("resource"), F.col(f"{r}_request").alias("request"),
                                 F.col(f"{r}_used").alias("used")) for r in resources])
    return joined.select(*TASK_KEY, "user", F.inline(entries))


def _per_request(pairs: DataFrame, requested: Column) -> DataFrame:
    return (pairs.filter(F.col("request").isNotNull() & F.col("used").isNotNull())
            .groupBy("resource", requested.alias("requested"))
            .agg(F.avg("used").alias("avg_used"), F.stddev_pop("used").alias("std_used")))


def usage_per_request(task_events: DataFrame, task_usage: DataFrame,
                      resources: tuple[str, ...] = RESOURCES) -> DataFrame:
    """Mean and spread of per-task use per request rounded to 0.01 (half-even
    on the exact value), for each resource."""
    pairs = request_usage_pairs(task_events, task_usage, resources)
    return _per_request(pairs, round_half_even_exact(F.col("request"), 2))


def usage_per_request_exact(task_events: DataFrame, task_usage: DataFrame,
                            resources: tuple[str, ...] = RESOURCES) -> DataFrame:
    """As :func:`usage_per_request`, grouping by the unrounded mean request."""
    pairs = request_usage_pairs(task_events, task_usage, resources)
    return _per_request(pairs, F.col("request"))


def usage_per_request_rounded(task_events: DataFrame, task_usage: DataFrame,
                              resources: tuple[str, ...] = RESOURCES) -> DataFrame:
    """Table-API variant: per-task request and use both rounded half-up to
    0.01; tasks without a request form their own (null) group."""
    pairs = request_usage_pairs(task_events, task_usage, resources, exact_mean)
    return (pairs.groupBy("resource", round_half_up(F.col("request"), 2).alias("requested"))
            .agg(F.avg(round_half_up(F.col("used"), 2)).alias("avg_used"),
                 F.stddev_pop(round_half_up(F.col("used"), 2)).alias("std_used")))


def usage_quantiles_per_request(task_events: DataFrame, task_usage: DataFrame,
                                resources: tuple[str, ...] = RESOURCES,
                                accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of per-task use per rounded request.

    Quantiles come from mergeable ``percentile_approx`` summaries (rank error
    at most 1/accuracy of the group size); ``n_tasks`` is exact.
    """
    pairs = request_usage_pairs(task_events, task_usage, resources).filter(
        F.col("request").isNotNull() & F.col("used").isNotNull())
    q = F.percentile_approx("used", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return (pairs.groupBy("resource", round_half_even_exact(F.col("request"), 2).alias("requested"))
            .agg(F.count("*").alias("n_tasks"), q.alias("q"))
            .select("resource", "requested", "n_tasks", F.col("q")[0].alias("p50_used"),
                    F.col("q")[1].alias("p95_used")))


def usage_per_request_by_class(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """CPU use against CPU request (rounded to 0.01) per scheduling class."""
    req = task_events.groupBy(*TASK_KEY).agg(exact_mean("cpu_request").alias("request"),
                                             first_class().alias("scheduling_class"))
    use = task_usage.groupBy(*TASK_KEY).agg(F.avg("cpu_rate").alias("used"))
    joined = (req.join(use, list(TASK_KEY))
              .filter(F.col("request").isNotNull() & F.col("used").isNotNull()))
    return (joined.groupBy("scheduling_class", round_half_even_exact(F.col("request"), 2).alias("requested"))
            .agg(F.count("*").alias("n_tasks"), F.avg("used").alias("avg_used"),
                 F.stddev_pop("used").alias("std_used")))


def usage_request_fit(task_events: DataFrame, task_usage: DataFrame,
                      resources: tuple[str, ...] = RESOURCES) -> DataFrame:
    """Least-squares line ``used = intercept + slope * request`` and Pearson
    correlation per resource, each task weighing 1."""
    pairs = request_usage_pairs(task_events, task_usage, resources).filter(
        F.col("request").isNotNull() & F.col("used").isNotNull())
    agg = pairs.groupBy("resource").agg(
        F.count("*").alias("n_tasks"), F.var_pop("request").alias("vx"), F.var_pop("used").alias("vy"),
        F.covar_pop("request", "used").alias("cxy"), F.avg("request").alias("mx"),
        F.avg("used").alias("my"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    corr = F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                  F.col("cxy") / (F.sqrt("vx") * F.sqrt("vy")))
    return agg.select("resource", "n_tasks", slope.alias("slope"),
                      (F.col("my") - slope * F.col("mx")).alias("intercept"), corr.alias("corr"))


_PAIRS_SQL = f"""
WITH req AS (SELECT job_id, task_index, min("user") AS "user", {exact_mean_sql("cpu_request")} AS cpu_r,
                    {exact_mean_sql("memory_request")} AS mem_r, {exact_mean_sql("disk_space_request")} AS disk_r
             FROM task_events GROUP BY 1, 2),
use AS (SELECT job_id, task_index, {exact_mean_sql("cpu_rate")} AS cpu_u, {exact_mean_sql("canonical_memory_usage")} AS mem_u,
               {exact_mean_sql("local_disk_space_usage")} AS disk_u FROM task_usage GROUP BY 1, 2),
j AS (SELECT * FROM req JOIN use USING (job_id, task_index)),
pairs AS (
  SELECT job_id, task_index, "user", 'cpu' AS resource, cpu_r AS request, cpu_u AS used FROM j
  UNION ALL SELECT job_id, task_index, "user", 'mem', mem_r, mem_u FROM j
  UNION ALL SELECT job_id, task_index, "user", 'disk', disk_r, disk_u FROM j)
"""

USAGE_PER_REQUEST_SQL = _PAIRS_SQL + """
SELECT resource, printf('%.2f', request)::DOUBLE AS requested, avg(used) AS avg_used, stddev_pop(used) AS std_used
FROM pairs WHERE request IS NOT NULL AND used IS NOT NULL GROUP BY 1, 2
"""
USAGE_PER_REQUEST_EXACT_SQL = _PAIRS_SQL + """
SELECT resource, request AS requested, avg(used) AS avg_used, stddev_pop(used) AS std_used
FROM pairs WHERE request IS NOT NULL AND used IS NOT NULL GROUP BY 1, 2
"""
USAGE_PER_REQUEST_ROUNDED_SQL = _PAIRS_SQL + """
, r AS (SELECT resource, round(request::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS requested,
               round(used::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS u FROM pairs)
SELECT resource, requested, avg(u) AS avg_used, stddev_pop(u) AS std_used FROM r GROUP BY 1, 2
"""
USAGE_REQUEST_FIT_SQL = _PAIRS_SQL + """
SELECT resource, count(*)::BIGINT AS n_tasks,
       CASE WHEN var_pop(request) > 0 THEN regr_slope(used, request) END AS slope,
       CASE WHEN var_pop(request) > 0 THEN regr_intercept(used, request) END AS intercept,
       CASE WHEN var_pop(request) > 0 AND var_pop(used) > 0 THEN corr(request, used) END AS corr
FROM pairs WHERE request IS NOT NULL AND used IS NOT NULL GROUP BY 1
"""
USAGE_PER_REQUEST_BY_CLASS_SQL = f"""
WITH req AS (SELECT job_id, task_index, {exact_mean_sql("cpu_request")} AS request,
                    arg_min(scheduling_class, (time, event_type, scheduling_class))
                      FILTER (WHERE scheduling_class IS NOT NULL) AS scheduling_class
             FROM task_events GROUP BY 1, 2),
use AS (SELECT job_id, task_index, avg(cpu_rate) AS used FROM task_usage GROUP BY 1, 2)
SELECT scheduling_class, printf('%.2f', request)::DOUBLE AS requested, count(*)::BIGINT AS n_tasks,
       avg(used) AS avg_used, stddev_pop(used) AS std_used
FROM req JOIN use USING (job_id, task_index)
WHERE request IS NOT NULL AND used IS NOT NULL GROUP BY 1, 2
"""

# ---------------------------------------------------------------------------
# Users
# ---------------------------------------------------------------------------


def user_resource_requests(task_events: DataFrame) -> DataFrame:
    """Per user: jobs, tasks, and summed per-task CPU and memory requests."""
    tasks = task_requests(task_events)
    per_job = tasks.groupBy("user", "job_id").agg(
        F.count("*").alias("_t"), F.sum("cpu_request").alias("_c"), F.sum("mem_request").alias("_m"))
    return per_job.groupBy("user").agg(
        F.count("*").alias("n_jobs"), F.sum("_t").cast("long").alias("n_tasks"),
        F.coalesce(F.sum("_c"), F.lit(0.0)).alias("cpu_requested"),
        F.coalesce(F.sum("_m"), F.lit(0.0)).alias("mem_requested"))


def top_users_by_cpu_request(task_events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users requesting the most CPU in total (ties by user)."""
    per_user = (user_resource_requests(task_events).filter(F.col("user").isNotNull())
                .select("user", "cpu_requested", "n_tasks"))
    order = [F.desc("cpu_requested"), F.asc("user")]
    top = per_user.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "user", "cpu_requested", "n_tasks")


def user_usage_ratio(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per user and resource (cpu, mem): summed requests, summed use, ratio."""
    pairs = request_usage_pairs(task_events, task_usage, ("cpu", "mem")).filter(
        F.col("request").isNotNull() & F.col("used").isNotNull())
    agg = pairs.groupBy("user", "resource").agg(
        F.count("*").alias("n_tasks"), F.sum("request").alias("requested"), F.sum("used").alias("used"))
    return agg.select("user", "resource", "n_tasks", "requested", "used",
                      ratio("used", "requested").alias("ratio"))


_USER_TASKS_SQL = """
WITH t AS (SELECT job_id, task_index, min("user") AS "user", avg(cpu_request) AS c, avg(memory_request) AS m
           FROM task_events GROUP BY 1, 2)
"""
USER_RESOURCE_REQUESTS_SQL = _USER_TASKS_SQL + """
SELECT "user", count(DISTINCT job_id)::BIGINT AS n_jobs, count(*)::BIGINT AS n_tasks,
       coalesce(sum(c), 0) AS cpu_requested, coalesce(sum(m), 0) AS mem_requested
FROM t GROUP BY 1
"""
TOP_USERS_BY_CPU_REQUEST_SQL = _USER_TASKS_SQL + """
, u AS (SELECT "user", coalesce(sum(c), 0) AS cpu_requested, count(*)::BIGINT AS n_tasks
        FROM t WHERE "user" IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT row_number() OVER (ORDER BY cpu_requested DESC, "user")::INTEGER AS rank,
                      "user", cpu_requested, n_tasks FROM u) WHERE rank <= 10
"""
USER_USAGE_RATIO_SQL = _PAIRS_SQL + """
SELECT "user", resource, count(*)::BIGINT AS n_tasks, sum(request) AS requested, sum(used) AS used,
       sum(used) / nullif(sum(request), 0) AS ratio
FROM pairs WHERE request IS NOT NULL AND used IS NOT NULL AND resource IN ('cpu', 'mem') GROUP BY 1, 2
"""

# ---------------------------------------------------------------------------
# Usage summaries
# ---------------------------------------------------------------------------


def _seconds(value: str) -> Column:
    length = (F.col("end_time") - F.col("start_time")).cast("double")
    return F.sum(F.col(value) * length / F.lit(float(US_PER_SECOND)))


def task_usage_summary(task_usage: DataFrame) -> DataFrame:
    """One row per task: samples, busy time, CPU seconds, means and peaks."""
    return task_usage.groupBy(*TASK_KEY).agg(
        F.count("*").alias("n_samples"),
        F.sum(F.col("end_time") - F.col("start_time")).alias("busy_us"),
        _seconds("cpu_rate").alias("cpu_seconds"),
        F.avg("cpu_rate").alias("avg_cpu"), F.max("maximum_cpu_rate").alias("peak_cpu"),
        F.avg("canonical_memory_usage").alias("avg_mem"),
        F.max("maximum_memory_usage").alias("peak_mem"),
        F.count_distinct("machine_id").alias("n_machines"),
        F.min("start_time").alias("first_start"), F.max("end_time").alias("last_end"))


def job_usage_summary(task_usage: DataFrame) -> DataFrame:
    """Per job: tasks, machines, CPU and memory consumed, first and last time.

    Distinct tasks and machines come from a pre-aggregation per
    (job, task, machine), so a job with most of the rows is split across the
    shuffle by its tasks and machines.
    """
    per_tm = task_usage.groupBy("job_id", "task_index", "machine_id").agg(
        _seconds("cpu_rate").alias("_c"), _seconds("canonical_memory_usage").alias("_m"),
        F.min("start_time").alias("_s"), F.max("end_time").alias("_e"))
    return per_tm.groupBy("job_id").agg(
        F.count_distinct("task_index").alias("n_tasks"),
        F.count_distinct("machine_id").alias("n_machines"),
        F.sum("_c").alias("cpu_seconds"), F.sum("_m").alias("mem_seconds"),
        F.min("_s").alias("first_start"), F.max("_e").alias("last_end"))


def cluster_usage_hourly(task_usage: DataFrame) -> DataFrame:
    """Cluster CPU and memory consumed per trace hour (by start time).

    Rows are summed per (hour, task, machine) before tasks and machines are
    counted, so the distinct counts multiply those sums and not the rows.
    """
    per_tm = task_usage.groupBy(trace_hour("start_time").alias("hour"), *TASK_KEY, "machine_id").agg(
        _seconds("cpu_rate").alias("_c"), _seconds("canonical_memory_usage").alias("_m"), F.count("*").alias("_n"))
    return per_tm.groupBy("hour").agg(
        F.sum("_c").alias("cpu_seconds"), F.sum("_m").alias("mem_seconds"),
        F.count_distinct(*TASK_KEY).alias("n_tasks"), F.count_distinct("machine_id").alias("n_machines"),
        F.sum("_n").alias("n_rows"))


def cpi_by_platform(machine_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Mean cycles and memory accesses per instruction per hardware platform.

    Usage rows are reduced to sums per machine first; only the per-machine
    sums meet the per-machine platform table in the join.
    """
    per_machine = task_usage.groupBy("machine_id").agg(
        F.count("*").alias("_rows"),
        F.count("cycles_per_instruction").alias("_ncpi"), F.sum("cycles_per_instruction").alias("_scpi"),
        F.count("memory_accesses_per_instruction").alias("_nmai"),
        F.sum("memory_accesses_per_instruction").alias("_smai"))
    joined = per_machine.join(machine_platforms(machine_events), "machine_id", "left")
    agg = joined.groupBy("platform_id").agg(
        F.sum("_rows").cast("long").alias("n_rows"), F.sum("_ncpi").cast("long").alias("n_cpi"),
        F.sum("_scpi").alias("_scpi"), F.sum("_nmai").alias("_nmai"), F.sum("_smai").alias("_smai"))
    return agg.select("platform_id", "n_rows", "n_cpi", ratio("_scpi", "n_cpi").alias("mean_cpi"),
                      ratio("_smai", "_nmai").alias("mean_mai"))


TASK_USAGE_SUMMARY_SQL = """
SELECT job_id, task_index, count(*)::BIGINT AS n_samples, sum(end_time - start_time)::BIGINT AS busy_us,
       sum(cpu_rate * (end_time - start_time) / 1e6) AS cpu_seconds, avg(cpu_rate) AS avg_cpu,
       max(maximum_cpu_rate) AS peak_cpu, avg(canonical_memory_usage) AS avg_mem,
       max(maximum_memory_usage) AS peak_mem, count(DISTINCT machine_id)::BIGINT AS n_machines,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM task_usage GROUP BY 1, 2
"""
JOB_USAGE_SUMMARY_SQL = """
SELECT job_id, count(DISTINCT task_index)::BIGINT AS n_tasks, count(DISTINCT machine_id)::BIGINT AS n_machines,
       sum(cpu_rate * (end_time - start_time) / 1e6) AS cpu_seconds,
       sum(canonical_memory_usage * (end_time - start_time) / 1e6) AS mem_seconds,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM task_usage GROUP BY 1
"""
CLUSTER_USAGE_HOURLY_SQL = """
SELECT ((start_time - 600000000) // 3600000000)::BIGINT AS hour,
       sum(cpu_rate * (end_time - start_time) / 1e6) AS cpu_seconds,
       sum(canonical_memory_usage * (end_time - start_time) / 1e6) AS mem_seconds,
       count(DISTINCT (job_id, task_index))::BIGINT AS n_tasks, count(DISTINCT machine_id)::BIGINT AS n_machines,
       count(*)::BIGINT AS n_rows
FROM task_usage GROUP BY 1
"""
CPI_BY_PLATFORM_SQL = """
WITH p AS (SELECT machine_id, arg_min(platform_id, (time, event_type, platform_id))
                  FILTER (WHERE platform_id IS NOT NULL) AS platform_id
           FROM machine_events GROUP BY 1)
SELECT p.platform_id, count(*)::BIGINT AS n_rows, count(cycles_per_instruction)::BIGINT AS n_cpi,
       avg(cycles_per_instruction) AS mean_cpi, avg(memory_accesses_per_instruction) AS mean_mai
FROM task_usage u LEFT JOIN p USING (machine_id) GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _both(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, d, "task_events"), read_table(spark, d, "task_usage")


def usage_per_request_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Usage per rounded request; per resource parallel lists stored sorted by request."""
    df = usage_per_request(*_both(spark, trace_dir))
    return stored(spark, "usage_per_request", df,
                  store_parallel_lists("resource", "requested", ["avg_used", "std_used"]))


def usage_per_request_rounded_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Table-API variant, stored under its own key."""
    df = usage_per_request_rounded(*_both(spark, trace_dir))
    return stored(spark, "usage_per_request_rounded", df,
                  store_parallel_lists("resource", "requested", ["avg_used", "std_used"]))


def usage_per_request_exact_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return usage_per_request_exact(*_both(spark, trace_dir))


def usage_quantiles_per_request_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return usage_quantiles_per_request(*_both(spark, trace_dir))


def usage_per_request_by_class_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return usage_per_request_by_class(*_both(spark, trace_dir))


def usage_request_fit_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return usage_request_fit(*_both(spark, trace_dir))


def user_resource_requests_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return user_resource_requests(read_table(spark, trace_dir, "task_events"))


def top_users_by_cpu_request_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return top_users_by_cpu_request(read_table(spark, trace_dir, "task_events"))


def user_usage_ratio_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return user_usage_ratio(*_both(spark, trace_dir))


def task_usage_summary_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return task_usage_summary(read_table(spark, trace_dir, "task_usage"))


def job_usage_summary_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return job_usage_summary(read_table(spark, trace_dir, "task_usage"))


def cluster_usage_hourly_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return cluster_usage_hourly(read_table(spark, trace_dir, "task_usage"))


def cpi_by_platform_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return cpi_by_platform(read_table(spark, trace_dir, "machine_events"),
                           read_table(spark, trace_dir, "task_usage"))
