"""Near-duplicate embeddings by cross-polytope hashing.

Every vector is turned by fast Hadamard rotations with random signs; the axis
that the turned vector lies closest to, with its sign, is one hash.  A table
joins several of them into a bucket, the more vectors the more, and each vector
also enters the bucket of its second choice (multiprobe).  Vectors that share a bucket are candidate
pairs; their cosine is verified in double precision.  A pair that shares
several buckets counts in the first of them only, so links are counted exactly
without listing them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.buckets import Groups, cell_frames, cells, pairs, with_company
from tracelens.operators.graph import connected_components
from tracelens.session import shared_folder


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row (a power of two wide)."""
    step = 1
    while step < x.shape[1]:
        y = x.reshape(len(x), -1, 2, step)
        x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(x), -1)
        step *= 2
    return x


def hash_sizes(width: int, n: int) -> list[int]:
    """How many values each hash of a table keeps apart, for ``n`` vectors.

    There are at least two whole hashes, and from there on a bucket for about
    every vector: so buckets don't fill up as the table grows.
    """
    sizes = [2 * width, 2 * width]
    while (wanted := -(-n // math.prod(sizes))) > 1 and width > 1 and math.prod(sizes) < 2**48:
        sizes.append(min(wanted, 2 * width))
    return sizes


def bucket_codes(vectors: np.ndarray, tables: int, n: int, seed: int = 7) -> np.ndarray:
    """Buckets of every vector: per table the one of its closest axes, then the
    one with the least certain of them replaced by the second closest axis."""
    width = 1 << max(0, int(vectors.shape[1] - 1).bit_length())
    sizes = hash_sizes(width, n)
    hashes = len(sizes)
    x = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    rng, each = np.random.default_rng(seed), np.arange(len(x))
    codes = np.empty((len(x), tables, 2), np.int64)
    for table in range(tables):
        first, second, doubt = (np.empty((len(x), hashes), t) for t in (np.int64, np.int64, float))
        for k in range(hashes):
            turned = x
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width)) / np.sqrt(width)
            size = np.abs(turned)
            for place in (first, second):
                axis = size.argmax(axis=1)
                place[:, k] = 2 * axis + (turned[each, axis] < 0)
                if place is first:
                    doubt[:, k] = size[each, axis]
                    size[each, axis] = -1
                else:
                    doubt[:, k] -= size[each, axis]
        weakest = doubt.argmin(axis=1)
        probe = first.copy()
        probe[each, weakest] = second[each, weakest]
        scale = np.cumprod([1, *sizes[:-1]])
        codes[:, table, 0], codes[:, table, 1] = first % sizes @ scale, probe % sizes @ scale
    return codes.reshape(len(x), -1)


def close_vectors(vectors: DataFrame, threshold: float, *, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label", tables: int = 10) -> DataFrame:
    """``(id_col, n_links, component_id, kept)``, one row per row of ``vectors``.

    Vectors of equal, non-null label link at a cosine of ``threshold`` or
    more.  A vector that is null, zero, or holds null or non-finite components
    links with nothing; vectors of different length never link.  Equal vectors
    are compared once and weighted by their number, so a crowd of copies costs
    one comparison.  Rows with a null id are counted as partners, have
    themselves a null component and are not kept.
    """
    spark = vectors.sparkSession
    shared_folder(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.col("label").isNotNull() & F.col("vector").isNotNull()
              & F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
              & F.exists("vector", lambda v: v != 0))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = (rows.filter("vector IS NOT NULL").groupBy("label", "vector")
                .agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
                .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    n = distinct.count()

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby(frame["vector"].map(len)):
                codes = bucket_codes(_unit(part["vector"]), tables, n)
                yield part.assign(codes=list(codes))

    coded = distinct.select("item", "label", "copies", "vector").mapInPandas(
        hashed, "item long, label " + dict(rows.dtypes)["label"] + ", copies long, vector array<double>, codes array<long>")
    coded = coded.checkpoint()
    # Both buckets of a table go by its number: one vector's second may be another's first.
    members = (coded.select("item", "label", F.size("vector").alias("width"), "codes",
                            F.posexplode("codes").alias("place", "code"))
               .filter("place % 2 = 0 OR code != codes[place - 1]")
               .select("item", "label", "width", F.expr("place div 2").cast("int").alias("place"), "code"))
    bucket = ["label", "width", "place", "code"]

    def compare(frame: pd.DataFrame, cell: np.ndarray) -> pd.DataFrame:
        groups, n = Groups(len(frame)), np.zeros(len(frame), np.int64)
        codes, copies, place, code = np.stack(frame["codes"]), *(frame[c].to_numpy() for c in ("copies", "place", "code"))
        x = np.zeros((len(frame), frame["width"].max()))
        for width, at in frame.groupby("width").indices.items():
            x[at, :width] = _unit(frame["vector"].iloc[at])
        for a, b in pairs(cell, *(frame[c].to_numpy() for c in ("share", "low", "high"))):
            close = np.einsum("ij,ij->i", x[a], x[b]) >= threshold
            a, b = a[close], b[close]
            # The pair counts here only if it shares no earlier bucket.
            here = np.ones(len(a), bool)
            for table in range(tables):
                p, q = codes[a, 2 * table:2 * table + 2], codes[b, 2 * table:2 * table + 2]
                shared = np.where((p[:, :, None] == q[:, None, :]).any(axis=2), p, np.iinfo(np.int64).max).min(axis=1)
                here &= (place[a] < table) | (shared == np.iinfo(np.int64).max) | ((place[a] == table) & (shared == code[a]))
            a, b = a[here], b[here]
            np.add.at(n, a, copies[b])
            np.add.at(n, b, copies[a])
            groups.join(a, b)
        found, items = n > 0, frame["item"].to_numpy()
        return pd.DataFrame({"item": items[found], "n": n[found], "root": items[groups.root[found]]})

    # Only vectors that share a bucket travel.
    dealt = cells(with_company(members, bucket), bucket, "item").join(coded.select("item", "copies", "vector", "codes"), "item")
    met = cell_frames(dealt, bucket, compare, "item long, n long, root long").checkpoint()
    names = distinct.select("item", "label", "vector", "rep", "copies")
    groups = connected_components(distinct.select("item"), met, node="item", src="item", dst="root")
    named = names.join(groups, "item").join(met.groupBy("item").agg(F.sum("n").alias("n")), "item", "left")
    lowest = named.groupBy("component").agg(F.min("rep").alias("component_id"))
    named = (named.join(lowest, "component")
             .select("label", "vector", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.join(named, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def _unit(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one; scaled first, so that no square over- or underflows."""
    x = np.stack(vectors.to_numpy()).astype(float)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
