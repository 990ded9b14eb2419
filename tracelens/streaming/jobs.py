"""Structured Streaming versions of the running counts and state tables.

Every stream reads trace rows from files arriving in a landing folder.  The
checkpoint records the files already taken and the state of each
aggregation, so a stopped query resumes without losing or doubling rows.
No watermark is set: trace time is not arrival time, a row may arrive
arbitrarily late and must still count.  State stays bounded by the number of
keys (hours x classes, machines, tasks), never by rows, except for exact
de-duplication, which must remember every distinct row.  Usage windows keep
no state: their sums are added up when the table is read.

Each stream function returns a ``DataStreamWriter`` ready to start; the
matching ``*_table`` function reads the maintained table back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tracelens.functions import pct, trace_bucket, trace_hour
from tracelens.plans.machines import machine_state_columns
from tracelens.sources.ingest import ANY_AGE
from tracelens.schema import AFTER_WINDOW, EVICT, FAIL, SCHEDULE, TABLES, USAGE_STEP_US, WINDOW_START
from tracelens.streaming.state import batch_parts, current_state, upsert_writer


def read_arriving(spark: SparkSession, landing: str, table: str,
                  max_files_per_batch: int | None = None) -> DataFrame:
    """A stream over Parquet files of ``table`` arriving in ``landing``."""
    reader = spark.readStream.schema(TABLES[table]).option("maxFileAge", ANY_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(landing)


def _upsert(agg: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    return (agg.writeStream.outputMode("update").foreachBatch(upsert_writer(out))
            .option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------------------
# Hourly evictions
# ---------------------------------------------------------------------------

HOURLY_EVICTIONS = T.StructType([
    T.StructField("hour", T.LongType()), T.StructField("scheduling_class", T.LongType()),
    T.StructField("n_evictions", T.LongType())])


def stream_hourly_evictions(task_events: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Evictions per trace hour and class, updated as rows arrive."""
    agg = (task_events.filter((F.col("event_type") == EVICT) & (F.col("time") >= WINDOW_START)
                              & (F.col("time") < AFTER_WINDOW))
           .groupBy(trace_hour("time").alias("hour"), "scheduling_class")
           .agg(F.count("*").alias("n_evictions")))
    return _upsert(agg, out, checkpoint)


def hourly_evictions_table(spark: SparkSession, out: str) -> DataFrame:
    return current_state(spark, out, ["hour", "scheduling_class"], HOURLY_EVICTIONS)


# ---------------------------------------------------------------------------
# Five-minute usage windows
# ---------------------------------------------------------------------------

USAGE_WINDOW_PARTS = T.StructType([
    T.StructField("window", T.LongType()), T.StructField("machine_id", T.LongType()),
    T.StructField("n_rows", T.LongType()), T.StructField("cpu", T.DoubleType()),
    T.StructField("mem", T.DoubleType())])


def stream_usage_windows(task_usage: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Per (five-minute window, machine) partial sums, appended as rows arrive.

    Keeping the machine in the key makes the distinct machine count of a
    window exact: it is the number of machines of that window.  There are
    nearly as many keys as rows, too many to hold in memory between batches,
    so each batch writes the sums of its own rows.
    """
    write = upsert_writer(out)

    def add(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy(trace_bucket("start_time", USAGE_STEP_US).alias("window"), "machine_id")
              .agg(F.count("*").alias("n_rows"), F.sum("cpu_rate").alias("cpu"),
                   F.sum("canonical_memory_usage").alias("mem")), batch_id)

    return task_usage.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)


def usage_windows_table(spark: SparkSession, out: str) -> DataFrame:
    parts = (batch_parts(spark, out, ["window", "machine_id"], USAGE_WINDOW_PARTS).groupBy("window", "machine_id")
             .agg(*[F.sum(c).alias(c) for c in ("n_rows", "cpu", "mem")]))
    return parts.groupBy("window").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.sum("cpu").alias("cpu"),
        F.sum("mem").alias("mem"), F.count("*").alias("n_machines"))


# ---------------------------------------------------------------------------
# Machine state table
# ---------------------------------------------------------------------------

MACHINE_STATE = T.StructType([
    T.StructField("machine_id", T.LongType()), T.StructField("is_on", T.BooleanType()),
    T.StructField("cpus", T.DoubleType()), T.StructField("memory", T.DoubleType()),
    T.StructField("platform_id", T.StringType()), T.StructField("last_time", T.LongType())])


def stream_machine_state(machine_events: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Each machine's current state, decided by trace time, not arrival.

    Every column is the greatest ``(time, event_type, value)`` struct, an
    aggregate that does not depend on arrival order, so late rows land in
    the right place.
    """
    agg = machine_events.groupBy("machine_id").agg(*machine_state_columns())
    return _upsert(agg, out, checkpoint)


def machine_state_table(spark: SparkSession, out: str) -> DataFrame:
    return current_state(spark, out, ["machine_id"], MACHINE_STATE)


# ---------------------------------------------------------------------------
# Running class distribution
# ---------------------------------------------------------------------------

CLASS_TASK_PARTS = T.StructType([
    T.StructField("scheduling_class", T.LongType()), T.StructField("job_id", T.LongType()),
    T.StructField("task_index", T.LongType()), T.StructField("n_events", T.LongType())])


def stream_class_distribution(task_events: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Per (class, task) event counts, updated as rows arrive."""
    agg = task_events.groupBy("scheduling_class", "job_id", "task_index").agg(
        F.count("*").alias("n_events"))
    return _upsert(agg, out, checkpoint)


def class_distribution_table(spark: SparkSession, out: str) -> DataFrame:
    parts = current_state(spark, out, ["scheduling_class", "job_id", "task_index"], CLASS_TASK_PARTS)
    return parts.groupBy("scheduling_class").agg(
        F.sum("n_events").cast("long").alias("n_events"), F.count("*").alias("n_tasks"))


# ---------------------------------------------------------------------------
# Failure recovery with per-task state
# ---------------------------------------------------------------------------

RECOVERY_OUT = T.StructType([
    T.StructField("job_id", T.LongType()), T.StructField("task_index", T.LongType()),
    T.StructField("delays", T.ArrayType(T.LongType())),
    T.StructField("changed", T.ArrayType(T.IntegerType()))])


def stream_failure_recovery(task_events: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Reschedules per task, maintained with per-task state as rows arrive.

    The state of a task is the set of its FAIL and SCHEDULE rows, so repeats
    change nothing, and a late row re-sorts only its own task.  A task's rows
    are few, so the sort is small.
    """
    # Whole 64-bit integers throughout: ids that differ by one stay apart.
    event = F.struct("time", "event_type", F.col("machine_id").cast("string").alias("machine"))
    per_task = (task_events.select("job_id", "task_index", "time", "event_type", "machine_id")
                .dropna().filter(F.col("event_type").isin(FAIL, SCHEDULE))
                .groupBy("job_id", "task_index").agg(F.sort_array(F.collect_set(event)).alias("events")))

    def reschedule(event: Column, following: Column) -> Column:
        pair = (event["event_type"] == FAIL) & (following["event_type"] == SCHEDULE)
        return F.when(pair, F.struct((following["time"] - event["time"]).alias("delay"),
                                     (following["machine"] != event["machine"]).cast("int").alias("changed")))

    following = F.slice("events", 2, F.size("events"))
    found = F.array_compact(F.zip_with("events", following, reschedule))
    return _upsert(per_task.select("job_id", "task_index", found.alias("r"))
                   .select("job_id", "task_index", F.col("r.delay").alias("delays"), F.col("r.changed").alias("changed")),
                   out, checkpoint)


def failure_recovery_table(spark: SparkSession, out: str) -> DataFrame:
    per_task = current_state(spark, out, ["job_id", "task_index"], RECOVERY_OUT)
    tr = per_task.select(F.explode(F.arrays_zip("delays", "changed")).alias("t")).select("t.*")
    agg = tr.agg(F.count("*").alias("n"), F.sum("changed").cast("long").alias("n_changed"),
                 F.avg("delays").alias("mean_us"), F.stddev_pop("delays").alias("stddev_us"),
                 F.min("delays").alias("min_us"), F.max("delays").alias("max_us"))
    return agg.select("n", F.coalesce("n_changed", F.lit(0)).cast("long").alias("n_changed"),
                      pct("n_changed", "n").alias("changed_pct"), "mean_us", "stddev_us", "min_us", "max_us")


# ---------------------------------------------------------------------------
# Exact de-duplication of usage records
# ---------------------------------------------------------------------------


def stream_usage_dedup(task_usage: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Pass each distinct usage row once, the first time it arrives.

    Repeats may arrive at any distance, so the de-duplication state holds
    every distinct row seen; use the RocksDB state store for large traces.
    The file sink commits each batch exactly once.
    """
    return (task_usage.dropDuplicates(task_usage.columns)
            .writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", checkpoint))


def usage_dedup_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(TABLES["task_usage"]).parquet(out)
