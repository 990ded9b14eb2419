"""Forecast of the cluster's load for the coming day.

The load is averaged per hour first; the model then works on one row per hour
and resource.  An hour's forecast is the mean load of the last week known a day
ahead, plus what this hour of the day has differed from the others so far.  That
difference is trusted as far as it stands out from its own scatter, so a trace
without a daily rhythm gets a level forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.operators import grid_averages
from tracelens.plans.allocation import HOURS, usage_changes
from tracelens.schema import CAPACITY_USAGE, US_PER_HOUR, WINDOW_END, WINDOW_START
from tracelens.sources.tables import read_table

DAY, WEEK = 24, 7 * 24   # hours


def day_ahead(hourly: DataFrame) -> DataFrame:
    """``hourly`` (``resource``, ``hour``, ``used``) with ``forecast`` and
    ``day_before``, both from hours at least a day earlier.

    Every resource has all hours; those to come have a null ``used``.  Without
    an earlier hour there is no forecast.
    """
    of_day = (F.col("hour") % DAY).alias("of_day")
    in_order = Window.partitionBy("resource").orderBy("hour")
    same_hour = Window.partitionBy("resource", "of_day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    known = hourly.select("*", of_day, F.avg("used").over(in_order.rowsBetween(1 - DAY - WEEK, -DAY)).alias("level"),
                          F.lag("used", DAY).over(in_order).alias("day_before"))
    # Each hour against the day that it ends.
    day = in_order.rowsBetween(1 - DAY, 0)
    apart = F.when(F.count("used").over(day) == DAY, F.col("used") - F.avg("used").over(day))
    shifts = known.withColumn("apart", apart).select(
        "*", F.avg("apart").over(same_hour).alias("shift"),
        (F.var_samp("apart").over(same_hour) / F.count("apart").over(same_hour)).alias("scatter"))
    trust = F.greatest(F.lit(0.0), 1 - F.try_divide(F.col("scatter"), F.col("shift") * F.col("shift")))
    forecast = F.greatest(F.lit(0.0), F.col("level") + F.coalesce(trust * F.col("shift"), F.lit(0.0)))
    return shifts.select("resource", "hour", "used", F.when(F.col("level").isNotNull(), forecast).alias("forecast"), "day_before")


def cluster_load_forecast(task_usage: DataFrame, held_out_days: int = 7) -> DataFrame:
    """CPU and memory load expected in each hour of the day after the window.

    ``held_out_error`` is the mean absolute error of the same forecast over the
    last days of the window, each made from the time before it alone;
    ``day_before_error`` is that of repeating the day before.
    """
    grid = task_usage.sparkSession.range(HOURS).select(
        F.explode(F.array(*map(F.lit, CAPACITY_USAGE))).alias("resource"), F.col("id").alias("cell"))
    known = grid_averages(usage_changes(task_usage).filter(F.col("t") < WINDOW_END), grid, key="resource", values=["used"],
                          start=WINDOW_START, width=US_PER_HOUR).withColumnRenamed("cell", "hour")
    coming = grid.filter(F.col("cell") < DAY).select("resource", (F.col("cell") + HOURS).alias("hour"), F.lit(None).cast("double").alias("used"))
    rows = day_ahead(known.unionByName(coming))
    held_out = F.col("hour").between(HOURS - DAY * held_out_days, HOURS - 1)
    resource = Window.partitionBy("resource")

    def error(guess: str) -> Column:
        return F.avg(F.when(held_out, F.abs(F.col(guess) - F.col("used")))).over(resource)

    return (rows.select("resource", "hour", "forecast", error("forecast").alias("held_out_error"), error("day_before").alias("day_before_error"))
            .filter(F.col("hour") >= HOURS))


def cluster_load_forecast_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return cluster_load_forecast(read_table(spark, trace_dir, "task_usage"))
