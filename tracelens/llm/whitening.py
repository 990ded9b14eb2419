"""Whitening of embeddings by exact linear algebra.

Entries are put on an integer grid, so the scatter matrix is an exact integer
matrix whatever the order of the rows.  Its characteristic polynomial is found
modulo many primes by Hessenberg reduction and put together by Chinese
remaindering.  All its roots are real, so signs of coefficients count them
exactly; halving intervals isolates the largest ones to high precision.  The
component of a root spans the null space of the matrix less the root, found by
inverse iteration in fixed-point integers.

Spark sums the scatter over all rows, and deals out the primes and the roots.
Only matrices of the vectors' dimensions, never rows, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRID = 64               # steps of the grid per unit
BLOCK_ROWS = 4096       # rows multiplied at once
PRIMES_PER_TASK = 16
ROOT_BITS = 96          # binary places of a root
LIMB_BITS, LIMBS = 32, 5
LARGEST = 2.0**62       # entries beyond it, in grid steps, count as this


# --- exact sums over the rows ---------------------------------------------------------

def grid(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of whole grid steps."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(GRID * entries), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact matrix product: of doubles if every sum stays below 2^53, else of Python's integers."""
    if left.size and right.size and int(abs(left).max()) * int(abs(right).max()) * left.shape[1] < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left.astype(object) @ right.astype(object)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a task's rows of all products of two entries, the entries, and one, in limbs."""
    total = 0
    for batch in batches:
        rows = grid(batch.column(0))
        rows = np.hstack([rows, np.ones((len(rows), 1), np.int64)])
        for start in range(0, len(rows), BLOCK_ROWS):
            part = rows[start:start + BLOCK_ROWS]
            total = total + product(part.T, part).astype(object)
    if isinstance(total, int):
        return
    cells = total[np.triu_indices(len(total))]
    for limb in range(LIMBS):
        top = limb == LIMBS - 1
        values = (cells if top else cells & ((1 << LIMB_BITS) - 1)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(np.full(len(cells), limb)), pa.array(values)],
                                         names=["cell", "limb", "value"])
        cells = cells >> LIMB_BITS


def moments(vectors: DataFrame, dims: int) -> np.ndarray:
    """Exact matrix of products of the entries and a constant one, summed over all rows."""
    parts = (vectors.mapInArrow(_moments, "cell long, limb long, value long").filter("value != 0")
             .groupBy("cell", "limb").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros((dims + 1, dims + 1), object)
    rows, columns = np.triu_indices(dims + 1)
    for cell, limb, value in parts.itertuples(index=False, name=None):
        total[rows[cell], columns[cell]] += int(value) << LIMB_BITS * int(limb)
    return np.triu(total) + np.triu(total, 1).T


# --- characteristic polynomial ----------------------------------------------------------

def primes(count: int) -> np.ndarray:
    """The ``count`` largest primes below 2^31."""
    top, width = 2**31 - 1, 50 * count + 1000
    small = np.ones(46342, bool)
    small[:2] = False
    for p in range(2, 216):
        small[p * p::p] = False
    is_prime = np.ones(width, bool)                 # place i stands for top - i
    for p in np.flatnonzero(small).tolist():
        is_prime[top % p::p] = False
    return top - np.flatnonzero(is_prime)[:count]


def polynomials_modulo(matrix: np.ndarray, moduli: np.ndarray) -> np.ndarray:
    """Characteristic polynomial of an integer matrix modulo each prime, constant term first."""
    n, each = len(matrix), np.arange(len(moduli))
    a = np.stack([(matrix % int(p)).astype(np.int64) for p in moduli])
    p = moduli.astype(np.int64)[:, None]
    for k in range(1, n - 1):                       # clear column k - 1 below the subdiagonal
        pivot = k + (a[:, k:, k - 1] != 0).argmax(axis=1)
        a[each, pivot], a[:, k] = a[:, k].copy(), a[each, pivot].copy()
        a[each, :, pivot], a[:, :, k] = a[:, :, k].copy(), a[each, :, pivot].copy()
        inverse = np.array([pow(int(x), -1, int(m)) if x else 0 for x, m in zip(a[:, k, k - 1], moduli)])
        factors = a[:, k + 1:, k - 1] * inverse[:, None] % p
        a[:, k + 1:] = (a[:, k + 1:] - factors[:, :, None] * a[:, k, None]) % p[:, None]
        a[:, :, k] = (a[:, :, k] + (a[:, :, k + 1:] * factors[:, None] % p[:, None]).sum(axis=2)) % p
    found = np.zeros((len(moduli), n + 1, n + 1), np.int64)   # row k: polynomial of the leading k x k part
    found[:, 0, 0] = 1
    for k in range(n):
        found[:, k + 1, 1:] = found[:, k, :-1]
        found[:, k + 1] = (found[:, k + 1] - a[:, k, k, None] * found[:, k]) % p
        below = np.ones((len(moduli), 1), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * a[:, i + 1, i, None] % p
            found[:, k + 1] = (found[:, k + 1] - below * a[:, i, k, None] % p * found[:, i]) % p
    return found[:, n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant term first, for a matrix without negative eigenvalues.

    Coefficients then alternate in sign, and none is larger than (1 + the mean
    eigenvalue) to the power of the dimensions, which bounds the primes needed.
    """
    n = len(matrix)
    bits = n * (int(matrix.trace()) // n + 2).bit_length() + 1
    count = bits // 30 + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        moduli = primes(count)
        for batch in batches:
            for start in batch["id"] * PRIMES_PER_TASK:
                part = moduli[start:start + PRIMES_PER_TASK]
                yield pd.DataFrame({"prime": part, "residues": list(polynomials_modulo(matrix, part))})

    tasks = -(-count // PRIMES_PER_TASK)
    rows = spark.range(0, tasks, 1, tasks).mapInPandas(run, "prime long, residues array<long>").collect()
    whole = math.prod(r.prime for r in rows)
    weights = [whole // r.prime * pow(whole // r.prime, -1, r.prime) for r in rows]
    out = []
    for k in range(n + 1):
        sign = (-1) ** (n - k)
        out.append(sign * (sign * sum(w * r.residues[k] for w, r in zip(weights, rows)) % whole))
    return out


# --- roots ------------------------------------------------------------------------------

def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots are greater: the changes of sign in the polynomial moved by
    ``point``, which is exact because all roots are real."""
    moved = list(polynomial)
    for start in range(len(moved) - 1):
        for k in range(len(moved) - 2, start - 1, -1):
            moved[k] += point * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The largest ``count`` positive roots, falling, each with its multiplicity;
    in units of 2^-ROOT_BITS and less than one unit too large."""
    degree = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (degree - k) for k, c in enumerate(polynomial)]
    out, held = [], 0
    limit = abs(scaled[-2]) + 1                     # the sum of all roots
    todo = [(0, limit, roots_above(scaled, 0), 0)]  # low, high, and the roots above each
    while todo and held < count:
        low, high, above_low, above_high = todo.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:             # a single root: the sign at a point tells its side
            while high - low > 1:
                middle = (low + high) // 2
                value = reduce(lambda v, c: v * middle + c, reversed(scaled), 0)
                if value and (value < 0) == bool(above_low % 2):
                    low = middle
                else:
                    high = middle
        if high - low == 1:
            out.append((high, above_low - above_high))
            held += above_low - above_high
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return out


# --- components -------------------------------------------------------------------------

def null_space(matrix: np.ndarray, root: int, multiplicity: int) -> np.ndarray:
    """Unit vectors, one per row, that span the eigenvectors of a root."""
    n, places = len(matrix), 2 * ROOT_BITS
    rows = (matrix << places) - np.eye(n, dtype=int).astype(object) * (root << places - ROOT_BITS)
    # The rows of the factors of elimination are applied to the right sides at once.
    sides = np.random.default_rng(n).integers(-2**30, 2**30, (n, multiplicity)).astype(object) << places
    order, factors = [], []
    for k in range(n):
        pivot = k + int(np.argmax(abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        factor = (rows[k + 1:, k] << places) // rows[k, k]
        rows[k + 1:, k:] -= factor[:, None] * rows[k, k:] >> places
        order.append(pivot)
        factors.append(factor)
    for _ in range(2):
        for k, (pivot, factor) in enumerate(zip(order, factors)):
            sides[[k, pivot]] = sides[[pivot, k]]
            sides[k + 1:] -= factor[:, None] * sides[k] >> places
        for k in range(n - 1, -1, -1):
            sides[k] = ((sides[k] << places) - (rows[k, k + 1:, None] * sides[k + 1:]).sum(axis=0)) // rows[k, k]
        # Back to few digits; columns that share a root are kept apart.
        for j in range(multiplicity):
            for i in range(j):
                sides[:, j] -= sides[:, i] * (sides[:, i] @ sides[:, j]) // (sides[:, i] @ sides[:, i])
            excess = int(abs(sides[:, j]).max()).bit_length() - places
            sides[:, j] = sides[:, j] >> excess if excess > 0 else sides[:, j] << -excess
    vectors = (sides / (1 << places)).astype(np.float64).T
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def components(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors as rows."""
    roots = largest_roots(characteristic_polynomial(spark, matrix), count) if matrix.any() else []
    if not roots:
        return np.zeros(0), np.zeros((0, len(matrix)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in batch["id"]:
                yield pd.DataFrame({"root": i, "vector": list(null_space(matrix, *roots[i]))})

    rows = spark.range(0, len(roots), 1, len(roots)).mapInPandas(run, "root long, vector array<double>").collect()
    rows = sorted(rows, key=lambda r: r.root)[:count]
    return np.array([roots[r.root][0] / (1 << ROOT_BITS) for r in rows]), np.array([r.vector for r in rows])


# --- the operator -----------------------------------------------------------------------

def identity_error(vectors: DataFrame, means: np.ndarray, axes: np.ndarray) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(axes) + 1, len(axes) + 1))
        for batch in batches:
            white = (grid(batch.column(0)) - means) @ axes.T
            white = np.hstack([white, np.ones((len(white), 1))])
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = cells.sort_values("cell")["value"].to_numpy().reshape(len(axes) + 1, -1)
    total = total / total[-1, -1]
    return float(abs(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) - np.eye(len(axes))).max())


def whiten(embeddings: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 32) -> DataFrame:
    """Whitened coordinates of every vector on the ``count`` largest components.

    Returns one row per vector: the id, ``n`` (vectors fitted), ``deviation``
    (exact sum over dimensions of (n * entry - sum of entries)^2, in grid
    steps), ``whitened``, ``explained`` (each component's share of all variance)
    and ``identity_error``.  A component without variance can't be whitened, so
    there may be fewer than ``count``, down to none.  Left out are vectors that
    are null or empty, hold a null or non-finite entry, or differ in length from
    most others.  Repeated rows count each time; a null id is kept.
    """
    spark = embeddings.sparkSession
    finite = F.forall(vector_col, lambda entry: F.abs(entry) < float("inf"))    # NaN is greater
    whole = embeddings.filter(finite & (F.size(vector_col) > 0)).select(F.col(id_col), F.col(vector_col).alias("_vector"))
    schema = (f"id {embeddings.schema[id_col].dataType.simpleString()}, n long, deviation decimal(38,0), "
              "whitened array<double>, explained array<double>, identity_error double")
    lengths = whole.groupBy(F.size("_vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    whole = whole.filter(F.size("_vector") == lengths.dims)
    vectors = whole.select("_vector")
    total = moments(vectors, lengths.dims)
    n, sums = int(total[-1, -1]), total[-1, :-1]
    scatter = n * total[:-1, :-1] - np.outer(sums, sums)     # n^2 times the covariance
    values, axes = components(spark, scatter, count)
    means = (sums / n).astype(np.float64)
    axes = axes * (n / np.sqrt(values))[:, None]
    explained = values / max(int(scatter.trace()), 1)
    error = identity_error(vectors, means, axes) if len(axes) else 0.0
    squares = int(sums @ sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = grid(batch.column(1))
            own = np.array([int(x) for x in product(rows, sums[:, None])[:, 0]], object)
            size = rows.astype(object) if abs(rows).max(initial=0) > 2**24 else rows
            deviation = n * n * (size * size).sum(axis=1).astype(object) - 2 * n * own + squares
            white = (rows - means) @ axes.T
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(axes)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.full(len(rows), n)),
                pa.array([d if d < 10**38 else None for d in deviation.tolist()], pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(offsets, white.ravel()), pa.ListArray.from_arrays(offsets, np.tile(explained, len(rows))),
                pa.array(np.full(len(rows), error))], names=["id", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(run, schema).withColumnRenamed("id", id_col)
