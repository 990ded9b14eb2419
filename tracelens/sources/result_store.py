"""Keyed result store for analysis outputs.

Every key holds either a *record* (one JSON object) or a *list* of JSON
entries:

* storing a record under a key replaces the record stored there;
* storing a list appends its entries after the entries already there;
* storing a list where a record is stored, or the reverse, raises
  :class:`ShapeMismatch` and writes nothing.

Each store call writes its own new folder, ``<root>/<key>/<kind>/<stamp>``,
so concurrent calls never overwrite each other and an interrupted call leaves
no partial state visible to readers (they skip folders without ``_SUCCESS``).
The shape of a key is fixed by the first call through an exclusive create of
``<root>/<key>/_shape``.  Reading resolves "latest record wins" and "lists in
append order" with ordinary aggregations, so nothing is ever rewritten or
deleted.
"""

from __future__ import annotations

import json
import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = "record"
LIST = "list"
KEEP_NULLS = {"ignoreNullFields": "false"}

_ROW_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("stamp", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("value_json", T.StringType()),
])

_KEY_RE = re.compile(r"^[A-Za-z0-9_.\-]+$")


class ShapeMismatch(ValueError):
    """A list was stored where a record is, or the reverse."""


def sorted_struct(df: DataFrame) -> Column:
    """A struct of all columns with field names sorted, recursively.

    ``to_json`` of it gives compact JSON with object keys in sorted order.
    """
    def build(col: Column, dtype: T.DataType) -> Column:
        if isinstance(dtype, T.StructType):
            names = sorted(f.name for f in dtype.fields)
            by_name = {f.name: f.dataType for f in dtype.fields}
            return F.struct(*[build(col.getField(n), by_name[n]).alias(n) for n in names])
        if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
            return F.transform(col, lambda e: build(e, dtype.elementType))
        return col

    names = sorted(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.struct(*[build(F.col(f"`{n}`"), types[n]).alias(n) for n in names])


class ResultStore:
    """Result store rooted at a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- shape bookkeeping -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def _read_marker(self, fs, p) -> str:
        for _ in range(50):
            stream = fs.open(p)
            try:
                reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                    self.spark.sparkContext._jvm.java.io.InputStreamReader(stream))
                line = reader.readLine()
            finally:
                stream.close()
            if line:
                return line.strip()
            time.sleep(0.05)
        raise RuntimeError(f"shape marker {p} stays empty")

    def _claim_shape(self, key: str, kind: str) -> None:
        fs, p = self._fs_path(f"{self.root}/{key}/_shape")
        if not fs.exists(p):
            try:
                out = fs.create(p, False)
                try:
                    out.write(bytearray(kind.encode()))
                finally:
                    out.close()
                return
            except Exception:  # another writer created it first
                pass
        stored = self._read_marker(fs, p)
        if stored != kind:
            raise ShapeMismatch(f"key {key!r} holds a {stored}, cannot store a {kind}")

    # -- writes ------------------------------------------------------------
    def _write(self, key: str, kind: str, values: DataFrame) -> str:
        if not _KEY_RE.match(key):
            raise ValueError(f"invalid result key {key!r}")
        self._claim_shape(key, kind)
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        path = f"{self.root}/{key}/{kind}/{stamp}"
        (values.select(F.lit(key).alias("key"), F.lit(kind).alias("kind"),
                       F.lit(stamp).alias("stamp"), "seq", "value_json")
         .write.mode("errorifexists").json(path))
        return path

    def put_record(self, key: str, record: DataFrame | dict) -> str:
        """Replace the record under ``key`` by a one-row DataFrame or a dict."""
        if isinstance(record, dict):
            text = json.dumps(record, sort_keys=True, separators=(",", ":"))
            values = self.spark.createDataFrame([(0, text)], "seq long, value_json string")
        else:
            values = record.select(F.lit(0).cast("long").alias("seq"),
                                   F.to_json(sorted_struct(record), KEEP_NULLS).alias("value_json"))
        return self._write(key, RECORD, values.coalesce(1))

    def append(self, key: str, entries: DataFrame, order_by: list[str] | None = None) -> str:
        """Append the rows of ``entries`` (in ``order_by`` order) to the list under ``key``."""
        # A distributed sort followed by monotonically increasing ids keeps
        # the order without moving the rows into one partition; readers turn
        # the ids into dense positions.
        ordered = entries.orderBy(*order_by) if order_by else entries
        with_seq = ordered.withColumn("__seq", F.monotonically_increasing_id())
        values = with_seq.select(
            F.col("__seq").cast("long").alias("seq"),
            F.to_json(sorted_struct(entries), KEEP_NULLS).alias("value_json"))
        return self._write(key, LIST, values)

    # -- reads -------------------------------------------------------------
    def read(self, key: str = "*") -> DataFrame:
        """All stored values, or those of one key, as ``(key, position, value_json)`` rows."""
        fs, p = self._fs_path(f"{self.root}/{key}/*/*/_SUCCESS")
        complete = [status.getPath().getParent().toString() for status in fs.globStatus(p) or []]
        if not complete:
            return self.spark.createDataFrame([], "key string, position bigint, value_json string")
        rows = self.spark.read.schema(_ROW_SCHEMA).json(complete)
        records = (rows.filter(F.col("kind") == RECORD)
                   .groupBy("key")
                   .agg(F.max(F.struct("stamp", "value_json")).alias("w"))
                   .select("key", F.lit(0).cast("long").alias("position"),
                           F.col("w.value_json").alias("value_json")))
        entries = rows.filter(F.col("kind") == LIST)
        # Position = entries of earlier appends + rank inside this append.
        # Appends are few per key, so the prefix sum runs over a tiny table.
        sizes = entries.groupBy("key", "stamp").agg(F.count("*").alias("n"))
        offsets = sizes.withColumn(
            "offset",
            F.coalesce(F.sum("n").over(Window.partitionBy("key").orderBy("stamp")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)))
        rank_in_batch = F.dense_rank().over(Window.partitionBy("key", "stamp").orderBy("seq")) - 1
        lists = (entries.withColumn("r", rank_in_batch)
                 .join(offsets.select("key", "stamp", "offset"), ["key", "stamp"])
                 .select("key", (F.col("offset") + F.col("r")).cast("long").alias("position"),
                         "value_json"))
        return records.unionByName(lists)

    def get(self, key: str) -> DataFrame:
        return self.read(key)


def default_store(spark: SparkSession) -> ResultStore:
    """The store below the shared folder of the session."""
    from tracelens.session import shared_folder
    return ResultStore(spark, f"{shared_folder(spark)}/results")
