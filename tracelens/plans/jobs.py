"""Running a batch analysis as a job: materialise once, store, return.

A batch job computes its result, checkpoints it into the shared folder
(``spark.checkpoint.dir``) so the plan runs exactly once and survives the
loss of an executor, writes the stored form into the result store, and
returns the checkpointed DataFrame to the caller.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import shared_folder
from tracelens.sources.result_store import ResultStore, default_store

Storer = Callable[[ResultStore, str, DataFrame], None]


def stored(spark: SparkSession, key: str, result: DataFrame, storer: Storer,
           store: ResultStore | None = None) -> DataFrame:
    """Materialise ``result`` once, store it under ``key`` and return it."""
    shared_folder(spark)
    materialised = result.checkpoint(eager=True)
    storer(store or default_store(spark), key, materialised)
    return materialised


def as_table(spark: SparkSession, rows: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``rows`` as a Parquet table and return the table.

    The folder ``path`` must not exist yet.  Without one, the table goes to a
    new folder, called after ``name``, in the shared folder.
    """
    path = path or f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store_histogram(value_col: str, count_col: str) -> Storer:
    """Record ``{value_col: [...], count_col: [...]}`` in ascending value order.

    Histograms have one entry per distinct value of a capacity or count, so
    the record stays small however large the trace is.
    """
    def run(store: ResultStore, key: str, df: DataFrame) -> None:
        pairs = F.sort_array(F.collect_list(F.struct(value_col, count_col)))
        record = df.agg(pairs.alias("p")).select(
            F.col(f"p.{value_col}").alias(value_col), F.col(f"p.{count_col}").alias(count_col))
        store.put_record(key, record)
    return run


def store_scalar(col: str) -> Storer:
    """Record ``{col: value}`` from a one-row result."""
    def run(store: ResultStore, key: str, df: DataFrame) -> None:
        store.put_record(key, df.select(col))
    return run


def store_pairs(key_col: str, value_col: str) -> Storer:
    """Record ``{"pairs": [[key, value], ...]}`` in key order (nulls first)."""
    def run(store: ResultStore, key: str, df: DataFrame) -> None:
        pairs = F.sort_array(F.collect_list(F.struct(key_col, value_col)))
        record = df.agg(pairs.alias("p")).select(
            F.transform("p", lambda s: F.array(s[key_col].cast("double"), s[value_col].cast("double")))
            .alias("pairs"))
        store.put_record(key, record)
    return run


def store_parallel_lists(group_col: str, order_col: str, cols: list[str]) -> Storer:
    """Record ``{group: {order_col: [...], col: [...]}}`` per group value.

    Used for "per resource, parallel lists sorted by X": one list entry per
    distinct rounded value, so the record size is bounded by the value range.
    """
    def run(store: ResultStore, key: str, df: DataFrame) -> None:
        per = (df.groupBy(group_col)
               .agg(F.sort_array(F.collect_list(F.struct(order_col, *cols))).alias("p"))
               .select(group_col, F.struct(*[F.col(f"p.{c}").alias(c) for c in [order_col, *cols]]).alias("v")))
        record = per.agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct(group_col, "v")))).alias("by"))
        store.put_record(key, record.select(F.col("by").alias("by_" + group_col)))
    return run


def store_lists(group_col: str, order_by: list[str]) -> Storer:
    """Record with one list of rows per value of ``group_col``, in ``order_by``
    order.  For results whose size doesn't grow with the trace."""
    def run(store: ResultStore, key: str, df: DataFrame) -> None:
        rest = [c for c in df.columns if c != group_col and c not in order_by]
        entries = F.sort_array(F.collect_list(F.struct(*order_by, *rest)))
        lists = df.groupBy(group_col).agg(entries.alias("entries"))
        store.put_record(key, lists.agg(F.map_from_entries(F.sort_array(F.collect_list(
            F.struct(group_col, "entries")))).alias("by_" + group_col)))
    return run
