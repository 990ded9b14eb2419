"""All eight core analyses in one call.

Each analysis scans only the columns it uses, is materialised once into the
shared folder and stored under its own result key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.plans import load, machines, recovery, resources, scheduling
from tracelens.plans.jobs import (
    store_histogram, store_pairs, store_parallel_lists, store_lists, store_scalar, stored,
)
from tracelens.sources.result_store import ResultStore
from tracelens.sources.tables import Trace


def all_analyses_report(spark: SparkSession, trace_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Run and store every core analysis; return ``(key, n_rows)`` per stored result."""
    t = Trace(spark, trace_dir)
    me, je, te, tu = t.machine_events, t.job_events, t.task_events, t.task_usage
    plan = [
        ("cpu_distribution", machines.cpu_distribution(me), store_histogram("cpus", "n_machines")),
        ("power_lost", machines.power_lost(me), store_scalar("power_lost_pct")),
        ("class_distribution", scheduling.class_distribution(je, te),
         store_lists("entity", ["scheduling_class"])),
        ("eviction_probability", scheduling.eviction_probability(te),
         store_pairs("scheduling_class", "probability")),
        ("machines_per_job", scheduling.machines_per_job(te), store_histogram("n_machines", "n_jobs")),
        ("usage_per_request", resources.usage_per_request(te, tu),
         store_parallel_lists("resource", "requested", ["avg_used", "std_used"])),
        ("eviction_curve", load.eviction_curve(me, te, tu),
         store_parallel_lists("resource", "utilization", ["cum_evictions"])),
        ("failure_recovery", recovery.failure_recovery(te), store_scalar("changed_pct")),
    ]
    counts = []
    for key, df, storer in plan:
        done = stored(spark, key, df, storer, store)
        counts.append((key, done.count()))
    return spark.createDataFrame(counts, "key string, n_rows bigint").withColumn(
        "stored", F.lit(True))
