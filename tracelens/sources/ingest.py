"""Loading raw text parts of the trace into typed columnar tables.

* :func:`bulk_ingest` reads every part of every table (gzip parts included)
  with the declared schema and writes one Parquet folder per table.  Gzip is
  not splittable, so each part is one read task; the parts themselves are
  the unit of parallelism.
* :func:`incremental_ingest` is resumable: a Structured Streaming file
  source with an ``availableNow`` trigger loads exactly the parts that are
  new since the last run.  The checkpoint records which files were taken and
  the Parquet sink's commit log makes every batch land exactly once, so a
  stopped run neither skips nor repeats a part, and a failed batch is simply
  taken again on the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens.sources.catalog import part_pattern, scan_parts

PART_RE = r"part-(\d+)-of-\d+\.csv"


def bulk_ingest(spark: SparkSession, landing_root: str, output_root: str,
                schemas: dict[str, T.StructType]) -> DataFrame:
    """Read ``<landing_root>/<table>/part-NNNNN-of-MMMMM.csv[.gz]`` for each
    table and write ``<output_root>/<table>`` as Parquet.

    Output folders must not exist yet.  Returns ``(table, n_parts, n_rows)``.
    """
    report = []
    for table, schema in schemas.items():
        pattern = part_pattern(landing_root, table)
        df = scan_parts(spark, pattern, schema)
        n_parts = len(df.inputFiles())
        obs = Observation(f"ingest_{table}")
        (df.observe(obs, F.count(F.lit(1)).alias("n_rows"))
         .write.mode("errorifexists").parquet(f"{output_root.rstrip('/')}/{table}"))
        report.append((table, n_parts, int(obs.get["n_rows"])))
    return spark.createDataFrame(report, "table string, n_parts bigint, n_rows bigint")


#: A part counts however old its file is; by default a stream skips files a
#: week older than the newest.
ANY_AGE = "36500d"


def incremental_ingest(spark: SparkSession, landing_root: str, output_root: str,
                       checkpoint_root: str, schemas: dict[str, T.StructType],
                       max_parts_per_batch: int | None = None,
                       stop_after_batches: int | None = None) -> None:
    """Load the parts of each table that earlier runs have not loaded.

    Each loaded row carries ``part_number`` (from its file name) so loads can
    be audited per part.  ``stop_after_batches`` stops a run early, the way
    an operator or a failure would; the next run resumes where it stopped.
    """
    for table, schema in schemas.items():
        reader = (spark.readStream.schema(schema)
                  .option("header", False).option("nullValue", "").option("emptyValue", "")
                  .option("pathGlobFilter", "part-*-of-*.csv*").option("maxFileAge", ANY_AGE))
        if max_parts_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_parts_per_batch)
        stream = (reader.csv(f"{landing_root.rstrip('/')}/{table}")
                  .withColumn("part_number",
                              F.regexp_extract(F.col("_metadata.file_name"), PART_RE, 1).cast("long")))
        writer = (stream.writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{table}")
                  .option("path", f"{output_root.rstrip('/')}/{table}")
                  .outputMode("append"))
        if stop_after_batches is None:
            writer.trigger(availableNow=True).start().awaitTermination()
            continue
        query = writer.trigger(processingTime="0 seconds").start()
        try:
            while True:
                progress = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
                if len(progress) >= stop_after_batches or not query.isActive:
                    break
                query.awaitTermination(0.2)
        finally:
            query.stop()


def ingested_parts(spark: SparkSession, output_root: str, tables: list[str]) -> DataFrame:
    """``(table, part_number, n_rows)`` of everything loaded so far."""
    frames = [spark.read.parquet(f"{output_root.rstrip('/')}/{t}")
              .groupBy("part_number").agg(F.count("*").alias("n_rows"))
              .select(F.lit(t).alias("table"), "part_number", "n_rows") for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
