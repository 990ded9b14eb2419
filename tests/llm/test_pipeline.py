"""The corpus pipeline on a small made-up corpus."""

import os
import random

import pytest
from pyspark.sql import functions as F


def test_stages_take_effect(documents, spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    passage = prose(60)
    texts = [prose(90) + "\n" + prose(30) for _ in range(20)] + [prose(70) + " " + passage, passage + " " + prose(80)]
    texts += [texts[4], texts[5] + " ", None, "", "too short", "same again " * 90]
    docs = documents(texts, sources=["a", None] * (len(texts) // 2))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path)).checkpoint()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns
            kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == set(range(24)) and set(kept[1]) == set(range(22))
    assert kept[2] == kept[1] | {21: texts[21].removeprefix(passage + " ")}
    assert set(kept[3]) <= set(kept[2]) and {r.doc_id for r in docs.filter("n_tokens > 0").collect()} == set(kept[3])
    assert corpus_pipeline.run(spark, str(tmp_path)).exceptAll(docs).count() == 0


def test_one_row_of_each_group_stays(documents, spark):
    import corpus_pipeline
    text, other = (" ".join(f"{word}{i}" for i in range(60)) for word in "ab")
    docs = documents([text, text, text, other, other + " end"], ids=[3, 3, 5, 7, 7])
    for given in (docs, docs.repartition(3)):
        kept = corpus_pipeline.drop_near_duplicates(spark, given, "")
        assert kept.columns == docs.columns
        assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, text), (7, other)]


def test_given_columns_pass_through(documents, spark):
    import corpus_pipeline
    names = ["measures", "failed_rules", "n_words", "n_removed", "removed", "kept_text", "fingerprint", "copies", "target", "_row", "at"]
    text = " ".join(f"word{i}" for i in range(80))
    docs = documents([text, text.upper(), text + " " + " ".join(f"more{i}" for i in range(80))]).select("*", *[F.lit(7).alias(n) for n in names])
    for given, left in ((docs, {0, 2}), (docs.limit(0), set())):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            given = stage(spark, given, "").checkpoint()
            assert given.columns == docs.columns
            rows = given.collect()
            assert all(r[n] == 7 for r in rows for n in names)
        assert {r.doc_id for r in rows} <= left and bool(rows) == bool(left)
