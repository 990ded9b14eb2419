"""Learned views of the trace, trained with Spark ML.

* :func:`eviction_risk_model` fits a logistic regression of "the task was
  evicted at least once" on the task's scheduling class, priority and mean
  resource requests, and scores every task.
* :func:`machine_load_profiles` groups machines by the shape of their daily
  load: the mean CPU and memory load per hour of day, relative to
  capacity, clustered with k-means.

Both train distributed (the ML estimators aggregate per partition), and the
feature tables have one row per task or per machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.plans.jobs import as_table
from tracelens.plans.load import machine_capacity
from tracelens.schema import EVICT, TASK_KEY, US_PER_DAY, US_PER_HOUR, WINDOW_START
from tracelens.sources.tables import read_table

RISK_FEATURES = ["class_code", "priority", "cpu_request", "memory_request", "disk_space_request",
                 "has_request"]


def eviction_features(task_events: DataFrame) -> DataFrame:
    """One row per task: class (earliest non-null), highest priority, mean
    requests (0 when missing, flagged by ``has_request``) and the label."""
    first_class = F.min(F.when(F.col("scheduling_class").isNotNull(),
                               F.struct("time", "event_type", "scheduling_class")))
    per = task_events.groupBy(*TASK_KEY).agg(
        first_class.getField("scheduling_class").alias("scheduling_class"),
        F.max("priority").alias("priority"),
        F.avg("cpu_request").alias("cpu_request"), F.avg("memory_request").alias("memory_request"),
        F.avg("disk_space_request").alias("disk_space_request"),
        F.max((F.col("event_type") == EVICT).cast("int")).cast("double").alias("evicted"))
    return per.select(
        *TASK_KEY, "scheduling_class", "evicted",
        F.coalesce(F.col("scheduling_class"), F.lit(4)).cast("double").alias("class_code"),
        F.col("priority").cast("double").alias("priority"),
        F.coalesce("cpu_request", F.lit(0.0)).alias("cpu_request"),
        F.coalesce("memory_request", F.lit(0.0)).alias("memory_request"),
        F.coalesce("disk_space_request", F.lit(0.0)).alias("disk_space_request"),
        F.col("cpu_request").isNotNull().cast("double").alias("has_request"))


def fit_eviction_risk(features: DataFrame, max_iter: int = 50) -> PipelineModel:
    encoder = OneHotEncoder(inputCols=["class_code"], outputCols=["class_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["class_vec"] + RISK_FEATURES[1:], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="evicted", maxIter=max_iter, regParam=0.01)
    return Pipeline(stages=[encoder, assembler, scaler, lr]).fit(features)


def score_eviction_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(*TASK_KEY, "scheduling_class", F.col("priority").cast("long").alias("priority"),
                         "cpu_request", "memory_request", F.col("evicted").cast("int").alias("evicted"),
                         vector_to_array("probability")[1].alias("risk"))


def eviction_risk_model(task_events: DataFrame) -> DataFrame:
    """Fit on every task and return each task's eviction risk score.

    The features are written as a table, which training reads several times."""
    features = as_table(task_events.sparkSession, eviction_features(task_events), "eviction_features")
    model = fit_eviction_risk(features)
    return score_eviction_risk(model, features)


def machine_hourly_load(machine_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per machine and hour of day: mean CPU and memory load over the trace
    days, relative to capacity.  A usage row counts in the hour of its start."""
    length = (F.col("end_time") - F.col("start_time")).cast("double")
    hourly = (task_usage.filter(F.col("end_time") > F.col("start_time"))
              .withColumn("day", F.floor((F.col("start_time") - WINDOW_START) / US_PER_DAY))
              .withColumn("hour", F.floor(F.pmod(F.col("start_time") - WINDOW_START, US_PER_DAY) / US_PER_HOUR)
                          .cast("int"))
              .groupBy("machine_id", "day", "hour")
              .agg((F.sum(F.col("cpu_rate") * length) / F.lit(float(US_PER_HOUR))).alias("cpu"),
                   (F.sum(F.col("canonical_memory_usage") * length) / F.lit(float(US_PER_HOUR))).alias("mem")))
    n_days = hourly.groupBy("machine_id").agg(F.count_distinct("day").alias("n_days"))
    cap = (machine_capacity(machine_events).groupBy("machine_id")
           .pivot("resource", ["cpu", "mem"]).agg(F.first("capacity")))
    per_hour = hourly.groupBy("machine_id", "hour").agg(F.sum("cpu").alias("cpu"), F.sum("mem").alias("mem"))
    return (per_hour.join(n_days, "machine_id").join(cap.withColumnsRenamed({"cpu": "cap_cpu", "mem": "cap_mem"}),
                                                     "machine_id")
            .select("machine_id", "hour",
                    (F.coalesce("cpu", F.lit(0.0)) / F.col("n_days") / F.col("cap_cpu")).alias("cpu_load"),
                    (F.coalesce("mem", F.lit(0.0)) / F.col("n_days") / F.col("cap_mem")).alias("mem_load")))


def machine_load_profiles(machine_events: DataFrame, task_usage: DataFrame, k: int = 4,
                          seed: int = 7) -> DataFrame:
    """Cluster machines into ``k`` daily load profiles.

    Returns ``(machine_id, profile, mean_cpu_load, mean_mem_load, peak_hour)``
    where ``profile`` numbers the k-means clusters by their mean CPU load.
    """
    hourly = machine_hourly_load(machine_events, task_usage).filter(
        F.col("cpu_load").isNotNull() & F.col("mem_load").isNotNull())
    hours = list(range(24))
    wide = (hourly.groupBy("machine_id").pivot("hour", hours)
            .agg(F.first("cpu_load").alias("c"), F.first("mem_load").alias("m"))
            .na.fill(0.0))
    feature_cols = [f"{h}_c" for h in hours] + [f"{h}_m" for h in hours]
    vec = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(wide)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    clustered = model.transform(vec).select("machine_id", "cluster")
    stats = hourly.groupBy("machine_id").agg(
        F.avg("cpu_load").alias("mean_cpu_load"), F.avg("mem_load").alias("mean_mem_load"),
        F.max_by("hour", "cpu_load").alias("peak_hour"))
    joined = clustered.join(stats, "machine_id")
    order = (joined.groupBy("cluster").agg(F.avg("mean_cpu_load").alias("_l"))
             .withColumn("profile", F.dense_rank().over(Window.orderBy("_l", "cluster")) - 1))
    return joined.join(order.select("cluster", "profile"), "cluster").select(
        "machine_id", F.col("profile").cast("long").alias("profile"), "mean_cpu_load", "mean_mem_load",
        F.col("peak_hour").cast("long").alias("peak_hour"))


def eviction_risk_model_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return eviction_risk_model(read_table(spark, trace_dir, "task_events"))


def machine_load_profiles_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machine_load_profiles(read_table(spark, trace_dir, "machine_events"),
                                 read_table(spark, trace_dir, "task_usage"))
