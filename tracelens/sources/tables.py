"""Typed reads of the six trace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.schema import TABLES


def table_path(trace_dir: str, name: str) -> str:
    return f"{trace_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, trace_dir: str, name: str) -> DataFrame:
    """Read one trace table from ``<trace_dir>/<name>.parquet``.

    The declared schema is always applied, so a folder written with a
    different physical type fails instead of silently changing the result,
    and no schema inference job runs.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(trace_dir, name))


class Trace:
    """Lazy accessors for the tables of one trace folder."""

    def __init__(self, spark: SparkSession, trace_dir: str):
        self.spark = spark
        self.trace_dir = trace_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.trace_dir, name)
        raise AttributeError(name)
