"""The operators applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm import (bpe, infill, language, licences, mixing, passages, quality, simhash, token_counts, url_filter,
                           vector_links, web_archive, whitening)
from tracelens.session import ship_package

#: Rules of the URL filter: host, start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Words that a mix has, as a share of all words.
MIX_SHARE = 1.5
#: Tokens that a model reads at once.
CONTEXT_TOKENS = 1024


def source_weight() -> Column:
    """Sources in code-point order weigh 5, 2 and 1 in turn."""
    return F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("place") % 3 + 1).cast("int"))


def prepare(spark: SparkSession) -> None:
    """Let Python workers find the package, and give them fewer rows at once:
    a document can be hundreds of kilobytes long."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2000)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def rank_file() -> bytes:
    return bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, and the text that they decode to, as digests."""
    encoded = bpe.encode(read(spark, folder, "documents"), rank_file(), ["doc_id"])
    return encoded.select("doc_id", bpe.n_tokens(F.col("token_ids")).alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's links."""
    return url_filter.judge_pages(read(spark, folder, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to packaged web archives and read back from them."""
    return web_archive.archive_pages(spark, read(spark, folder, "pages"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document, and whether the current policy keeps it."""
    rows = quality.ledger(read(spark, folder, "documents"))
    return rows.select("doc_id", *[F.col("measures")[m].alias(m) for m in quality.MEASURES[:5]],
                       quality.fails(quality.POLICIES["base"]).alias("base_failed"),
                       (~quality.fails(quality.POLICIES["v1"])).alias("kept"), "failed_rules")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of equal label: links, components, and which to keep."""
    return vector_links.close_vectors(read(spark, folder, "embeddings"), 0.98)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licences.recognise(read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the component of near-duplicates it belongs to."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=4, max_bits=4)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of earlier documents."""
    cut = passages.remove_repeated_passages(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.label").alias("lang_pred"), "found.score"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the mix of all sources takes."""
    return (mixing.mix(spark.read.parquet(f"{folder}/documents.parquet"), source_weight(), share=MIX_SHARE)
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents with their middle moved to the end, as digests, and rebuilt from that."""
    rows = infill.fill_in_middle(read(spark, folder, "documents"), seed=42, percent=50, suffix_first_percent=80)
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in tokens, and whether a model can read it at once."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        count = token_counts.count_tokens(F.col("text"), file.read())
    return (read(spark, folder, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 largest components, one row per component.
    A deviation beyond the range of a long is null."""
    rows = whitening.whiten(read(spark, folder, "embeddings"), count=32)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "one")
    return (rows.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", each)
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "one.whitened", "one.explained",
                    "identity_error"))
