"""Validating raw trace rows against the catalog.

Every field is parsed leniently: surrounding white space is ignored, and a
field that does not parse as its declared type becomes null.  A row missing
any mandatory column is quarantined with its table name and raw line; all
other rows are written typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens.sources.catalog import part_pattern


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse a ``value`` column of CSV lines into ``schema``, leniently.

    Fields are first split as text (quotes respected), then each is trimmed
    and converted with ``try_cast``: text that is not a number gives null
    instead of failing the job.  Each line is split once, whatever the number
    of fields that a later filter asks for.
    """
    text_schema = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    fields = F.from_csv(F.col("value"), text_schema, {"nullValue": "", "emptyValue": "", "mode": "PERMISSIVE"})
    # Filters move below a struct's fields, and would split the line again for
    # every field they name; they stay above a generator.
    parsed = lines.select(F.col("value").alias("_raw"), F.inline_outer(F.array(fields)))
    typed = []
    for f in schema.fields:
        raw = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            typed.append(raw.alias(f.name))
        else:
            typed.append(F.trim(raw).try_cast(f.dataType).alias(f.name))
    return parsed.select("_raw", *typed)


def validate_parts(spark: SparkSession, landing_root: str, output_root: str, quarantine_root: str,
                   schemas: dict[str, T.StructType], mandatory: dict[str, list[str]]) -> DataFrame:
    """Split each table's raw lines into typed good rows and quarantined bad
    rows.  Output folders must not exist yet.  Returns ``(table, n_good, n_bad)``."""
    report = []
    for table, schema in schemas.items():
        lines = spark.read.text(part_pattern(landing_root, table))
        rows = parse_lines(lines, schema)
        bad = F.lit(False)
        for c in mandatory[table]:
            bad = bad | F.col(c).isNull()
        flagged = rows.withColumn("_bad", bad)
        good_obs, bad_obs = Observation(f"good_{table}"), Observation(f"bad_{table}")
        (flagged.filter(~F.col("_bad")).drop("_raw", "_bad")
         .observe(good_obs, F.count(F.lit(1)).alias("n"))
         .write.mode("errorifexists").parquet(f"{output_root.rstrip('/')}/{table}"))
        (flagged.filter(F.col("_bad")).select(F.lit(table).alias("table"), F.col("_raw").alias("line"))
         .observe(bad_obs, F.count(F.lit(1)).alias("n"))
         .write.mode("errorifexists").parquet(f"{quarantine_root.rstrip('/')}/{table}"))
        report.append((table, int(good_obs.get["n"]), int(bad_obs.get["n"])))
    return spark.createDataFrame(report, "table string, n_good bigint, n_bad bigint")
