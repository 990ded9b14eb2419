"""Fill-in-the-middle texts, token counts and whitening against brute-force versions."""

import hashlib
import math
import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelens.llm import infill, token_counts, whitening

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "a  b c\x1cd\n", "word " * 3000, "x" * 70_000 + " y", "你好 \U0001f600 <|endoftext|> don't",
       "a <P> b", "<S>", "x <M", "< <S <P> <", "a<|endoftext|><|endoftext|> ", "aaaaaaa aaaa"]


def made_up_texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("ab<PS>M \n\té你\U0001f600'1st_-", k=rng.randint(1, 400))) for _ in range(n)]


def infilled(doc_id, text):
    """One document by string slicing: tokens, form, lengths and output."""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((one % (len(tokens) + 1), two % (len(tokens) + 1)))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 50:
        return len(tokens), "plain", None, None, text
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if four % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_equal_string_slicing(documents):
    given = ODD + made_up_texts(1, 400) + ODD
    ids = [None, -5, 2**62] + list(range(len(given) - 3))
    rows = infill.fill_in_middle(documents(given, ids=ids)).withColumn("back", infill.restore(F.col("output"), F.col("form"))).collect()
    got = sorted(((r.doc_id, *r[1:]) for r in rows), key=repr)
    assert got == sorted(((i, *infilled(i, t or ""), t or "") for i, t in zip(ids, given)), key=repr)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_no_document_gives_no_text(documents):
    assert infill.fill_in_middle(documents(["a"]).limit(0)).collect() == []


def test_boundary_index_is_exact_for_any_spacing():
    rng = np.random.default_rng(2)
    texts = [np.cumsum(rng.pareto(0.7, n).astype(np.int64) + 1) for n in (1, 2, 5000, 1, 300)]
    offsets, starts = np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts[:-1]])
    index = infill.BoundaryIndex(offsets, starts)
    assert (index.offset(np.arange(len(offsets))) == offsets).all()
    regular = infill.BoundaryIndex(np.arange(0, 60_000, 6), np.array([0]))
    assert len(regular.firsts) == 1


@pytest.fixture(scope="module")
def tokenizer_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizer(documents, tokenizer_path):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(tokenizer_path)
    rng = random.Random(3)
    given = ODD + made_up_texts(4, 400) + ["".join(rng.choices("abcdefgh", k=5000)), "the" * 1500]
    with open(tokenizer_path, "rb") as file:
        rows = documents(given).select("text", token_counts.count_tokens(F.col("text"), file.read()).alias("n")).collect()
    assert len(rows) == len(given)
    for row in rows:
        assert row.n == len(known.encode(row.text or "", add_special_tokens=False).ids)


def test_other_kinds_of_tokenizers_are_refused(tokenizer_path):
    with open(os.path.join(os.path.dirname(tokenizer_path), "word_bpe_49k.json"), "rb") as file:
        with pytest.raises(ValueError):
            token_counts.TokenCounter(file.read())


VECTORS = "vec_id long, embedding array<float>, n int, id string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], VECTORS).repartition(3)


def check_whitened(spark, rows, count):
    """Whitening of (id, vector) rows against exact fractions and a plain eigensolver."""
    good = [(i, v) for i, v in rows if v and all(e is not None and math.isfinite(e) for e in v)]
    grid = [[math.floor(Fraction(float(np.float32(e))) * 64) + 1_000_000 for e in v] for _, v in good]
    n, sums = len(grid), [sum(column) for column in zip(*grid)]
    centred = np.array([[float(n * e - s) for e, s in zip(v, sums)] for v in grid]) / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes.T[::-1]
    got = whitening.whiten(vectors(spark, rows), count=count).collect()
    assert sorted((r.vec_id, int(r.deviation)) for r in got) == \
        sorted((i, sum((n * e - s) ** 2 for e, s in zip(v, sums))) for (i, _), v in zip(good, grid))
    white = {r.vec_id: r.whitened for r in got}
    white = np.array([white[i] for i, _ in good])
    rank = int((values > 1e-9 * values[0]).sum())
    assert white.shape == (n, min(count, rank))
    assert all(r.n == n and r.identity_error < 1e-9 for r in got)
    np.testing.assert_allclose(got[0].explained, values[:white.shape[1]] / values.sum(), rtol=1e-9)
    np.testing.assert_allclose(white.T @ white / n, np.eye(white.shape[1]), atol=1e-9)
    return white, centred @ axes[:white.shape[1]].T / np.sqrt(values[:white.shape[1]])


def test_whitened_vectors_equal_a_plain_eigensolver(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(400, 12)) * np.linspace(0.3, 4, 12)) @ rng.normal(size=(12, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 12), (903, [None] + [1.0] * 11), (904, [float("inf")] + [0.0] * 11)]
    white, expected = check_whitened(spark, rows + odd + [(905, rows[3][1]), (906, rows[3][1])], 8)
    np.testing.assert_allclose(abs(white), abs(expected), atol=1e-9)


def test_equal_eigenvalues_and_constant_dimensions(spark):
    square = [(i, [a, b, c, 0.5]) for i, (a, b, c) in enumerate((a, b, c) for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 3.0))]
    white, _ = check_whitened(spark, square, 4)
    assert white.shape[1] == 3


def test_very_large_entries_stay_exact(spark):
    rows = [(i, [i * 2.0**30, float(i % 3), -float(i * i)]) for i in range(12)]
    totals = [sum(int(e) for e in column) for column in zip(*(v for _, v in rows))]
    got = whitening.whiten(vectors(spark, rows), count=3).collect()
    assert {r.vec_id: int(r.deviation) for r in got} == \
        {i: 64**2 * sum((12 * int(e) - s) ** 2 for e, s in zip(v, totals)) for i, v in rows}
    # The variances differ by a factor of 10^18, yet all three directions are found.
    assert all(len(r.whitened) == 3 and r.identity_error < 1e-4 for r in got)


def test_without_variance_nothing_is_whitened(spark):
    assert whitening.whiten(vectors(spark, [(1, None), (2, [])])).collect() == []
    rows = whitening.whiten(vectors(spark, [(1, [0.5, 0.25]), (1, [0.5, 0.25]), (None, [0.5, 0.25]), (3, [1.0])])).collect()
    assert [(r.vec_id, r.n, r.deviation, r.whitened) for r in rows] == [(r.vec_id, 3, 0, []) for r in rows] and len(rows) == 3
