"""Prepares a documents table for training, stage by stage.

Each stage takes the documents that the one before kept and returns those it
keeps, with the columns of the input; the last returns their tokens.  Rows
with null or empty texts have no words and leave with the first stage; rows
without a ``doc_id`` leave with the second, which keeps one document of each
group by id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm import bpe, mixing, passages, quality, queries, simhash
from tracelens.session import shared_folder


def packed(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one: a stage's own columns can't
    replace given ones of their names."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))


def unpacked(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The given columns again, except for those that a stage changed."""
    return rows.select(*[changed.get(c, F.col("text") if c == "text" else F.col("_row")[c]).alias(c) for c in columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the current policy of quality rules keeps."""
    queries.prepare(spark)
    return unpacked(quality.ledger(packed(docs)).filter(~quality.fails(quality.POLICIES["v1"])), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id,
    and of several rows with this id the first in the order of all columns."""
    queries.prepare(spark)
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    kept = groups.filter("doc_id = component_id").select("doc_id").distinct()
    first = F.min(F.struct(*docs.columns)).alias("first")
    return docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(first).select("first.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold.  Untouched texts
    keep their white space; documents with no word left go."""
    queries.prepare(spark)
    cut = passages.remove_repeated_passages(packed(docs)).filter("n_words > n_removed")
    was_cut = F.col("n_removed") > 0
    text = F.when(was_cut, F.col("kept_text")).otherwise(F.col("text"))
    n_chars = F.when(was_cut, F.length("kept_text").cast("long")).otherwise(F.col("_row")["n_chars"])
    return unpacked(cut, docs.columns, text=text, n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of their sources takes them, none to two times."""
    return mixing.take(docs, mixing.mix(docs, queries.source_weight(), share=queries.MIX_SHARE))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers."""
    queries.prepare(spark)
    encoded = bpe.encode(docs, queries.rank_file(), ["doc_id", "source"])
    return encoded.select("doc_id", "source", bpe.n_tokens(F.col("token_ids")).alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written to the shared
    folder, so a lost executor never costs more than the stage at work."""
    target = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
