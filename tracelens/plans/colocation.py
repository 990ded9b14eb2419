"""Jobs that shared a machine at the same time.

Two jobs are linked when rows of each on one machine overlap in time
(``start_a < end_b`` and ``start_b < end_a``).  Instead of comparing all
pairs of rows on a machine, one ordered pass per machine groups its rows
into clusters: a row whose start is not before the running maximum end of
the rows before it opens a new cluster, and every job in a cluster is linked
to every other through a chain of overlapping rows.  A cluster contributes
a star of links to its smallest job; connected components over those links
give the answer.

Rows with ``end <= start`` cover nothing of their own; by the overlap rule
such a row links only to a proper row that strictly contains its span, and
it never extends or splits a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.operators.graph import connected_components
from tracelens.sources.tables import read_table


def colocation_links(task_usage: DataFrame) -> DataFrame:
    """``(job_id, rep)`` links: each job of a machine cluster to the cluster's smallest job.

    Clusters are found on distinct start times, not on rows: per machine and
    start time only the largest end matters for where clusters break, so a
    machine with a huge number of rows costs its distinct start times in the
    ordered pass.  Rows then find their cluster by an equi-join on
    (machine, start time).
    """
    rows = task_usage.select("machine_id", "job_id", "start_time", "end_time").distinct()
    proper = rows.filter(F.col("end_time") > F.col("start_time"))
    degenerate = (rows.filter(F.col("end_time") <= F.col("start_time"))
                  .select("machine_id", "job_id", F.col("end_time").alias("lo"), F.col("start_time").alias("hi")))
    starts = proper.groupBy("machine_id", F.col("start_time").alias("t")).agg(F.max("end_time").alias("max_end"))
    # Degenerate rows are looked up at their low end, before proper rows
    # starting at the same time, so the running maximum they see comes from
    # rows starting strictly earlier.
    points = degenerate.select("machine_id", F.col("lo").alias("t")).distinct()
    merged = (starts.select("machine_id", "t", F.lit(1).alias("kind"), "max_end")
              .unionByName(points.select("machine_id", "t", F.lit(0).alias("kind"),
                                         F.lit(None).cast("long").alias("max_end"))))
    w = Window.partitionBy("machine_id").orderBy("t", "kind")
    prev_max = F.max("max_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.col("kind") == 1) & (F.col("_prev_max").isNull() | (F.col("t") >= F.col("_prev_max")))
    tagged = (merged.withColumn("_prev_max", prev_max)
              .withColumn("_cluster", F.sum(opens.cast("int")).over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    start_cluster = tagged.filter(F.col("kind") == 1).select("machine_id", F.col("t").alias("start_time"),
                                                             "_cluster")
    point_cluster = tagged.filter(F.col("kind") == 0).select("machine_id", F.col("t").alias("lo"),
                                                             "_cluster", "_prev_max")
    proper_members = proper.join(start_cluster, ["machine_id", "start_time"]).select(
        "machine_id", "_cluster", "job_id")
    degenerate_members = (degenerate.join(point_cluster, ["machine_id", "lo"])
                          .filter((F.col("_cluster") > 0) & (F.col("_prev_max") > F.col("hi")))
                          .select("machine_id", "_cluster", "job_id"))
    members = proper_members.unionByName(degenerate_members).distinct()
    reps = members.groupBy("machine_id", "_cluster").agg(F.min("job_id").alias("rep"))
    return members.join(reps, ["machine_id", "_cluster"]).select("job_id", "rep").distinct()


def job_colocation_components(task_usage: DataFrame) -> DataFrame:
    """Per job: the smallest job id of its co-location component and the component size."""
    nodes = task_usage.select(F.col("job_id").alias("id")).distinct()
    links = colocation_links(task_usage).select(F.col("job_id").alias("src"), F.col("rep").alias("dst"))
    comp = connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count("*").alias("component_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("job_id"), "component", "component_size")


def job_colocation_components_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return job_colocation_components(read_table(spark, trace_dir, "task_usage"))
