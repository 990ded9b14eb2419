"""Resource requests that would fit recurring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions import exact_mean, exact_mean_sql, ratio
from tracelens.operators import keyed_running_sum
from tracelens.schema import TASK_KEY
from tracelens.sources.tables import read_table

# Resource -> (request column in task_events, peak column in task_usage).
REQUEST_PEAK = {"cpu": ("cpu_request", "maximum_cpu_rate"), "mem": ("memory_request", "maximum_memory_usage")}
PEAK_STEP = 0.001      # width of the ranges in which peaks are ranked


def recurring_jobs(job_events: DataFrame) -> DataFrame:
    """``(job_id, logical_job_name, n_jobs)`` of jobs that share their name with others.
    A job's name is its least non-null one."""
    names = job_events.groupBy("job_id").agg(F.min("logical_job_name").alias("logical_job_name")).dropna()
    shared = names.groupBy("logical_job_name").agg(F.count("*").alias("n_jobs")).filter("n_jobs > 1")
    return names.join(shared, "logical_job_name")


def request_recommendations(job_events: DataFrame, task_events: DataFrame, task_usage: DataFrame, percent: int = 95) -> DataFrame:
    """Recommended and present requests per recurring job and resource.

    The recommendation is the smallest peak of a task that at least ``percent``
    of the tasks don't exceed.  It is exact: tasks are counted per distinct peak,
    and ranks come from running counts, so no job's peaks meet in one task.
    """
    requests = task_events.groupBy(*TASK_KEY).agg(*[exact_mean(c).alias(f"request_{r}") for r, (c, _) in REQUEST_PEAK.items()])
    peaks = task_usage.groupBy(*TASK_KEY).agg(*[F.max(c).alias(f"peak_{r}") for r, (_, c) in REQUEST_PEAK.items()])
    entries = F.array(*[F.struct(F.lit(r).alias("resource"), F.col(f"request_{r}").alias("request"), F.col(f"peak_{r}").alias("peak"))
                        for r in REQUEST_PEAK])
    tasks = requests.join(peaks, list(TASK_KEY)).select("job_id", F.inline(entries)).dropna()
    key = ["logical_job_name", "resource"]
    levels = (tasks.join(recurring_jobs(job_events), "job_id").groupBy(*key, "n_jobs", "peak")
              .agg(F.count("*").alias("n"), F.sum("request").alias("request")))
    ranked = keyed_running_sum(levels, keys=key, order="peak", values=["n"], bucket_width=PEAK_STEP)
    totals = levels.groupBy(*key, "n_jobs").agg(F.sum("n").alias("n_tasks"), (F.sum("request") / F.sum("n")).alias("avg_request"))
    enough = 100 * F.col("n_cum") >= percent * F.col("n_tasks")
    return (ranked.select(*key, "peak", "n_cum").join(totals, key).filter(enough)
            .groupBy(*key, "n_jobs", "n_tasks", "avg_request").agg(F.min("peak").alias("recommended"))
            .withColumn("change", ratio("recommended", "avg_request")))


REQUEST_RECOMMENDATIONS_SQL = f"""
WITH names AS (SELECT job_id, min(logical_job_name) AS logical_job_name FROM job_events WHERE logical_job_name IS NOT NULL GROUP BY 1),
shared AS (SELECT logical_job_name, count(*) AS n_jobs FROM names GROUP BY 1 HAVING count(*) > 1),
req AS (SELECT job_id, task_index, {exact_mean_sql("cpu_request")} AS cpu, {exact_mean_sql("memory_request")} AS mem FROM task_events GROUP BY 1, 2),
peak AS (SELECT job_id, task_index, max(maximum_cpu_rate) AS cpu, max(maximum_memory_usage) AS mem FROM task_usage GROUP BY 1, 2),
tasks AS (SELECT job_id, 'cpu' AS resource, req.cpu AS request, peak.cpu AS peak FROM req JOIN peak USING (job_id, task_index)
          UNION ALL SELECT job_id, 'mem', req.mem, peak.mem FROM req JOIN peak USING (job_id, task_index)),
groups AS (SELECT logical_job_name, resource, any_value(n_jobs) AS n_jobs, count(*) AS n_tasks, avg(request) AS avg_request, list_sort(list(peak)) AS peaks
           FROM tasks JOIN names USING (job_id) JOIN shared USING (logical_job_name)
           WHERE request IS NOT NULL AND peak IS NOT NULL GROUP BY 1, 2)
SELECT logical_job_name, resource, n_jobs, n_tasks, avg_request, peaks[(95 * n_tasks + 99) // 100] AS recommended,
       peaks[(95 * n_tasks + 99) // 100] / nullif(avg_request, 0) AS change
FROM groups
"""


def request_recommendations_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return request_recommendations(*[read_table(spark, trace_dir, t) for t in ("job_events", "task_events", "task_usage")])
