"""Jobs that slow each other down on shared machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.operators import to_fixed_point
from tracelens.sources.tables import read_table

CELL_BITS = 29      # cells of time of 2**29 microseconds hold the usual usage interval
ROUNDING = 1e-9     # a value that exceeds its limit by less, relatively, is at the limit


def _in_cells(rows: DataFrame, top: F.Column) -> DataFrame:
    """``rows`` once for each cell of time that they touch.

    Cells double in size from level to level, up to ``top``.  A row lies in at most two
    cells of its own level, the first one as long as itself, and of those above.
    """
    levels = rows.select("*", _level().alias("own"), F.explode(F.sequence(_level(), top)).alias("level"))
    return levels.select("*", F.explode(F.expr("sequence(shiftright(s, level), shiftright(e - 1, level))")).alias("cell"))


def _level() -> F.Column:
    return F.greatest(F.lit(CELL_BITS), F.ceil(F.log2(F.col("e") - F.col("s")))).cast("int")


def noisy_neighbours(machine_events: DataFrame, task_usage: DataFrame, k: float = 2) -> DataFrame:
    """Slow usage rows per job and suspected neighbour.

    A row is slow if it needs more cycles per instruction than the mean of its job on
    that hardware platform by over ``k`` standard deviations.  The suspect is the
    other job that used most CPU on the machine meanwhile (null if none used any).
    Neighbours are looked up once per distinct span of time with a slow row.
    ``slow_us`` is null where it exceeds a 64-bit number, as rows without a real end can.
    """
    usage = task_usage.filter(F.col("end_time") > F.col("start_time")).select(
        "job_id", "machine_id", F.col("start_time").alias("s"), F.col("end_time").alias("e"), "cpu_rate",
        F.col("cycles_per_instruction").alias("cpi"))
    platforms = (machine_events.filter(F.col("platform_id").isNotNull()).groupBy("machine_id")
                 .agg(F.min(F.struct("time", "event_type", "platform_id")).alias("first"))
                 .select("machine_id", F.col("first.platform_id").alias("platform")))
    measured = usage.filter(F.col("cpi").isNotNull()).drop("cpu_rate").join(platforms, "machine_id", "left")
    usual = (measured.groupBy(F.col("job_id").alias("of_job"), F.col("platform").alias("of_platform"))
             .agg(F.avg("cpi").alias("mean"), F.stddev_pop("cpi").alias("deviation"), F.min("cpi").alias("low"), F.max("cpi").alias("high"))
             .filter("high > low"))
    slow = (measured.join(usual, (F.col("job_id") == F.col("of_job")) & F.col("platform").eqNullSafe(F.col("of_platform")))
            .filter(F.col("cpi") - F.col("mean") > k * (1 + ROUNDING) * F.col("deviation"))
            .groupBy("machine_id", "s", "e", "job_id").agg(F.count("*").alias("n")))
    busiest = _busiest_jobs(slow.select("machine_id", "s", "e").distinct(), usage)
    length = F.col("n").cast("decimal(19,0)") * (F.col("e") - F.col("s")).cast("decimal(19,0)")
    suspect = F.when(F.col("first_job") != F.col("job_id"), F.col("first_job")).otherwise(F.col("second_job"))
    return (slow.join(busiest, ["machine_id", "s", "e"], "left")
            .groupBy("job_id", suspect.alias("suspect_job_id"))
            .agg(F.sum("n").alias("n_slow"), F.sum(length).try_cast("long").alias("slow_us")))


def _busiest_jobs(spans: DataFrame, usage: DataFrame) -> DataFrame:
    """``spans`` with the two jobs that used most CPU on the machine in that time."""
    top = usage.agg(F.max(_level())).scalar()
    used = (usage.filter(F.col("cpu_rate") > 0).groupBy("machine_id", "job_id", "s", "e")
            .agg(F.sum(to_fixed_point(F.col("cpu_rate"))).alias("rate")))
    a, b = _in_cells(spans, top).alias("a"), _in_cells(used, top).alias("b")
    begin, end = F.greatest("a.s", "b.s"), F.least("a.e", "b.e")
    # Two rows meet on the level of the longer one, in the cell where their shared time begins.
    meet = ((F.col("a.machine_id") == F.col("b.machine_id")) & (F.col("a.level") == F.col("b.level")) & (F.col("a.cell") == F.col("b.cell"))
            & (F.greatest("a.own", "b.own") == F.col("a.level")) & (begin < end)
            & (F.call_function("shiftright", begin, F.col("a.level")) == F.col("a.cell")))
    amount = F.col("b.rate").cast("decimal(19,0)") * (end - begin).cast("decimal(19,0)")
    span = ["machine_id", "s", "e"]
    per_job = a.join(b, meet).groupBy(*[F.col(f"a.{c}").alias(c) for c in span], "b.job_id").agg(F.sum(amount).alias("amount"))
    place = F.row_number().over(Window.partitionBy(*span).orderBy(F.desc("amount"), "job_id"))
    return (per_job.withColumn("place", place).filter("place <= 2").groupBy(*span)
            .agg(*[F.max(F.when(F.col("place") == i, F.col("job_id"))).alias(c) for i, c in ((1, "first_job"), (2, "second_job"))]))


NOISY_NEIGHBOURS_SQL = f"""
WITH usage AS (SELECT row_number() OVER () AS id, * FROM task_usage WHERE end_time > start_time),
platforms AS (SELECT machine_id, arg_min(platform_id, (time, event_type, platform_id)) AS platform
              FROM machine_events WHERE platform_id IS NOT NULL GROUP BY 1),
measured AS (
  SELECT u.*, cycles_per_instruction AS cpi, avg(cpi) OVER g AS mean, stddev_pop(cpi) OVER g AS deviation,
         max(cpi) OVER g > min(cpi) OVER g AS varies
  FROM usage u LEFT JOIN platforms USING (machine_id) WHERE cycles_per_instruction IS NOT NULL WINDOW g AS (PARTITION BY job_id, platform)),
slow AS (FROM measured WHERE varies AND cpi - mean > 2 * (1 + {ROUNDING}) * deviation),
others AS (
  SELECT s.id, u.job_id AS suspect, sum(round(u.cpu_rate * 1e12)::HUGEINT *
         (least(u.end_time, s.end_time) - greatest(u.start_time, s.start_time))) AS amount
  FROM slow s JOIN usage u ON u.machine_id = s.machine_id AND u.job_id <> s.job_id AND u.start_time < s.end_time
       AND s.start_time < u.end_time AND u.cpu_rate > 0 GROUP BY ALL),
found AS (SELECT id, arg_min(suspect, (-amount, suspect)) AS suspect_job_id FROM others GROUP BY 1)
SELECT job_id, suspect_job_id, count(*) AS n_slow, sum(end_time - start_time)::BIGINT AS slow_us
FROM slow LEFT JOIN found USING (id) GROUP BY ALL
"""


def noisy_neighbours_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return noisy_neighbours(read_table(spark, trace_dir, "machine_events"), read_table(spark, trace_dir, "task_usage"))
