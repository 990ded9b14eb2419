"""The trace's schema catalog and typed scans of headerless text parts.

The catalog is a small CSV with the header
``file pattern,field number,content,format,mandatory`` and one line per
column of each table.  A column's name is its content lower-cased, with
``/`` removed and spaces turned into ``_`` (``disk I/O time`` ->
``disk_io_time``).  Lookups by content are exact; an unknown content is an
error, never a silent fallback to some other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_HEADER = ["file pattern", "field number", "content", "format", "mandatory"]

# Catalog format -> Spark type.  Flags (BOOLEAN) are read as 0/1 integers.
FORMAT_TYPES = {
    "INTEGER": T.LongType(),
    "BOOLEAN": T.LongType(),
    "FLOAT": T.DoubleType(),
    "STRING_HASH": T.StringType(),
    "STRING_HASH_OR_INTEGER": T.StringType(),
}


_TYPE_BY_NAME = {t.simpleString(): t for t in FORMAT_TYPES.values()}


class UnknownColumn(KeyError):
    """A catalog lookup named a column the catalog does not have."""


def column_name(content: str) -> str:
    return content.lower().replace("/", "").replace(" ", "_")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog as ``(table, field_number, column_name, spark_type, mandatory)``.

    The table is the first path component of the file pattern.  Read once;
    the result is a DataFrame so it can be joined or stored like any other.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in CATALOG_HEADER])
    raw = spark.read.schema(schema).option("header", True).csv(path)
    fmt = F.upper(F.trim(F.col("format")))
    type_name = F.coalesce(*[F.when(fmt == k, F.lit(v.simpleString())) for k, v in FORMAT_TYPES.items()])
    return raw.select(
        F.regexp_extract(F.col("file pattern"), r"^([^/]+)/", 1).alias("table"),
        F.trim(F.col("field number")).cast("long").alias("field_number"),
        F.trim(F.col("content")).alias("content"),
        F.lower(F.regexp_replace(F.regexp_replace(F.trim(F.col("content")), "/", ""), " ", "_"))
        .alias("column_name"),
        type_name.alias("spark_type"),
        (F.upper(F.trim(F.col("mandatory"))) == "YES").alias("mandatory"),
        F.col("format"))


class Catalog:
    """Column lists per table, resolved from a catalog file."""

    def __init__(self, spark: SparkSession, path: str):
        self.frame = read_catalog(spark, path)
        # The catalog has one line per column of six tables: a few dozen
        # rows of metadata, collected once to build reader schemas.
        rows = self.frame.orderBy("table", "field_number").collect()
        self._rows: dict[str, list] = {}
        for r in rows:
            if r["spark_type"] is None:
                raise ValueError(f"unknown format {r['format']!r} for {r['table']}.{r['content']}")
            self._rows.setdefault(r["table"], []).append(r)

    @property
    def tables(self) -> list[str]:
        return sorted(self._rows)

    def columns(self) -> DataFrame:
        return self.frame.select("table", "field_number", "column_name", "spark_type", "mandatory")

    def schema(self, table: str) -> T.StructType:
        if table not in self._rows:
            raise UnknownColumn(f"table {table!r} is not in the catalog")
        return T.StructType([T.StructField(r["column_name"], _TYPE_BY_NAME[r["spark_type"]])
                             for r in self._rows[table]])

    def mandatory(self, table: str) -> list[str]:
        return [r["column_name"] for r in self._rows[table] if r["mandatory"]]

    def field_number(self, table: str, content: str) -> int:
        """1-based field number of the column whose content is exactly ``content``."""
        for r in self._rows.get(table, []):
            if r["content"] == content:
                return int(r["field_number"])
        raise UnknownColumn(f"{table!r} has no column {content!r}")

    def resolve(self, table: str, names: list[str]) -> list[str]:
        """Check that every name is a column of ``table``; raise otherwise."""
        known = {r["column_name"] for r in self._rows.get(table, [])}
        missing = [n for n in names if n not in known]
        if missing:
            raise UnknownColumn(f"{table!r} has no columns {missing}")
        return names


def scan_parts(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """Headerless comma-separated parts (``.csv`` or ``.csv.gz``) with a
    declared schema: no inference, empty fields read as null."""
    return (spark.read.schema(schema)
            .option("header", False).option("nullValue", "").option("emptyValue", "")
            .option("mode", "PERMISSIVE")
            .csv(pattern))


def part_pattern(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}/part-*-of-*.csv*"
