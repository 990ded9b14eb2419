"""Upsert tables fed by streaming aggregations.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new
value of every key that changed.  :func:`upsert_writer` appends each batch
to its own folder ``<path>/batch_id=<n>/<attempt>``; a batch that is
replayed after a failure writes identical rows under the same batch id, so
nothing is lost or counted twice.  :func:`current_state` reads the table
back with the latest batch's row for every key.

Sums and counts need no state in memory: each batch appends what its own rows
add up to, and :func:`batch_parts` reads that back, to be added over the batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def upsert_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch under its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("errorifexists")
         .parquet(f"{path.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"))
    return write


def _written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of all attempts, with their batch id."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType()),
                                               T.StructField("attempt", T.StringType())])
    return spark.read.schema(full).option("basePath", path).parquet(f"{path.rstrip('/')}/batch_id=*/attempt=*")


def batch_parts(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """One row per key and batch, however often the batch was written."""
    values = [c for c in schema.fieldNames() if c not in keys]
    return _written(spark, path, schema).groupBy(*keys, "batch_id").agg(*[F.max(c).alias(c) for c in values])


def current_state(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The latest row per key over all batches written by :func:`upsert_writer`.

    Rows of one batch id are identical across attempts, so any of them is
    the key's value; the latest batch id wins.
    """
    rows = _written(spark, path, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_until_caught_up(query_writer, stop_after_batches: int | None = None) -> None:
    """Start a configured ``DataStreamWriter`` and process what has arrived.

    With ``stop_after_batches`` the query is stopped after that many
    non-empty micro-batches, as an operator or a failure would stop it.
    """
    if stop_after_batches is None:
        query_writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = query_writer.trigger(processingTime="0 seconds").start()
    try:
        while query.isActive:
            done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
            if len(done) >= stop_after_batches:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()
