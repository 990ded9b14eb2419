"""Operators on texts against brute-force versions."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tracelens.llm import bpe, language, licences, passages, quality, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "a  b\u00a0c\x1cd\n", "word " * 3000, "x" * 70_000, "\u4f60\u597d \U0001f600 <|endoftext|> don't",
       "One two. One two. One two.\nOne two. One two. One two.", "###### $$ %% && || <> *"]


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(n))


def texts(seed, n=60):
    """Made-up documents with copies, near copies and shared passages."""
    rng = random.Random(seed)
    out = [sentence(rng, rng.randint(5, 120)) for _ in range(n)]
    shared = [sentence(rng, rng.randint(11, 40)) for _ in range(4)]
    for i in range(0, n, 4):
        words = out[i].split()
        out[i] = " ".join(words[:7]) + "\n" + rng.choice(shared) + "  " + " ".join(words[7:])
    out += [out[3], out[5].upper(), out[5] + " end", out[8], out[8].replace("a", "b", 1)]
    return out


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_rank_file(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def test_tokens_equal_a_sequential_encoder(documents, tokenizer):
    import tiktoken
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, tokenizer.splitlines())}
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    mixed = ["".join(rng.choices("aAb \u00e91\u00b2\t\n.'s\u00df\u4f60\u00a0_-", k=rng.randint(1, 30))) for _ in range(500)]
    given = ODD + texts(1) + mixed + ["".join(rng.choices("abcab", k=3000)), "the" * 1500]
    rows = (bpe.encode(documents(given), tokenizer, ["doc_id", "text"]).withColumnRenamed("token_ids", "ids")
            .withColumn("back", bpe.decode(F.col("ids"), tokenizer)).withColumn("n", bpe.n_tokens(F.col("ids"))).collect())
    assert len(rows) == len(given)
    for row in rows:
        ids = [int.from_bytes(row.ids[i:i + 4], "little") for i in range(0, len(row.ids), 4)]
        assert ids == known.encode_ordinary(row.text or "")
        assert row.back == row.decoded == (row.text or "").encode() and row.n == len(ids)


def test_measures_equal_their_definitions(documents):
    given = ODD + texts(2) + ["a b c a b c a b", "x y\n\nx y\nz\n \nz\nz"]
    for row in quality.ledger(documents(given)).collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert m.n_dup_lines == sum(line in lines[:i] for i, line in enumerate(lines))
        failed = {rule for bit, rule in enumerate(quality.RULES) if row.failed_rules >> bit & 1}
        assert ("few_words" in failed) == (len(words) < 50)
        assert ("repeated_phrases" in failed) == (100 * len(covered) > 50 * len(words))


def test_ablations_count_what_only_one_rule_rejects(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed_rules long")
    names = list(quality.RULES)
    found = {(r.policy, r.rule): (r.n_failed, r.n_only)
             for r in quality.ablations(rows, {"both": names[:2], "one": [names[0]]}).collect()}
    assert found == {("both", names[0]): (3, 2), ("both", names[1]): (1, 0), ("one", names[0]): (3, 3)}


def test_policies_reject_junk_and_keep_prose(documents):
    rng = random.Random(3)
    prose = [sentence(rng, 80) for _ in range(5)]
    junk = [" ".join(w + "$$$" for w in prose[0].split()), prose[1].upper(), "same words again " * 40]
    kept = {r.doc_id for r in quality.ledger(documents(prose + junk)).filter(~quality.fails(quality.POLICIES["v1"])).collect()}
    assert kept == set(range(5))


def components(n, links):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def plain_fingerprint(text, size):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(documents):
    given = ODD + texts(4) + [texts(4)[7]] * 6
    prints = [plain_fingerprint(t, 4) for t in given]
    for max_bits in (4, 23):   # with 23 bits a third of all pairs are close
        links = [(a, b) for a in range(len(given)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= max_bits]
        assert links
        found = {r.doc_id: (r.fingerprint, r.component_id)
                 for r in simhash.near_duplicates(documents(given), 4, max_bits).collect()}
        assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, components(len(given), links)))}


def plain_removal(given, size):
    first, words = {}, [WORD.findall(t or "") for t in given]
    for i, own in enumerate(words):
        for at in range(len(own) - size + 1):
            first.setdefault(tuple(own[at:at + size]), i)
    for i, own in enumerate(words):
        gone = {j for at in range(len(own) - size + 1) if first[tuple(own[at:at + size])] < i for j in range(at, at + size)}
        yield len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)


def test_long_words_of_equal_letters_differ(documents):
    # Made-up words whose letters follow the Thue-Morse sequence and its complement:
    # polynomials modulo a power of two can't tell them apart.
    signs = [bin(i).count("1") % 2 for i in range(4096)]
    start = " ".join("abcdefghijkl")
    given = [f"{start} {''.join('xy'[s] for s in signs)}", f"{start} {''.join('yx'[s] for s in signs)}"]
    assert [r.n_removed for r in passages.remove_repeated_passages(documents(given)).collect()] == [0, 0]


def test_sketches_follow_the_corpus(documents, monkeypatch):
    docs = documents(["word " * 60_000] * 5)
    assert passages.sketches_for(docs, 13, 30) == (20, 1)
    monkeypatch.setattr(passages, "SKETCH_BITS", (4, 30))
    bits, parts = passages.sketches_for(docs, 13, 14)
    assert bits == 14 and parts * 2**14 >= 2 * 300_000 * 2 / 7


@pytest.mark.parametrize("parts", [1, 4])
def test_passages_equal_plain_removal(documents, monkeypatch, parts):
    monkeypatch.setattr(passages, "sketches_for", lambda *_: (20, parts))
    given = ODD + texts(5) + ["word " * 40, texts(5)[2] + " " + texts(5)[6]]
    cut = passages.remove_repeated_passages(documents(given), 13).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in cut} == dict(enumerate(plain_removal(given, 13)))
    for row in cut:
        words = WORD.findall(row.text or "")
        assert sum(r.end - r.start for r in row.removed) == row.n_removed
        assert " ".join(w for i, w in enumerate(words) if not any(r.start <= i < r.end for r in row.removed)) == row.kept_text


def test_windows_do_not_depend_on_sections(monkeypatch):
    given = [t.encode() for t in texts(6) if t]
    whole = [row for w in passages.windows(given, 5) for row in zip(*(x.tolist() for x in w))]
    monkeypatch.setattr(passages, "SECTION_WORDS", 9)
    monkeypatch.setattr(passages, "SLICE_BYTES", 200)
    assert sorted(whole) == sorted(row for w in passages.windows(given, 5) for row in zip(*(x.tolist() for x in w)))


def test_licences(documents):
    mit = "\n".join(["MIT License", "", "Copyright (c) 2020 Some Body", "",
                     licences.SENTENCES["mit-grant"].replace(" to deal", "\nto deal"), "",
                     licences.SENTENCES["mit-condition"], "", licences.SENTENCES["mit-warranty"]])
    bsd = " ".join(licences.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")).replace("met: ", "met:\n 1. ")
    given = {mit: ["MIT"], bsd: ["BSD-3-Clause"], bsd.rpartition("may be used")[0]: ["BSD-2-Clause"],
             "some text\nLicensed under CC BY-NC 4.0.\nall RIGHTS  reserved.\nmore": ["CC-BY-NC-4.0", "all-rights-reserved"],
             licences.SENTENCES["mit-condition"]: [], "The MIT License is short.": []}
    found = {r.doc_id: r.licences for r in licences.recognise(documents(ODD + list(given))).collect()}
    assert [found[i] for i in range(len(ODD))] == [[]] * len(ODD)
    assert [found[len(ODD) + i] for i in range(len(given))] == list(given.values())


@pytest.mark.parametrize("text, want", [
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("It is not licensed under the MIT License.", []),
    ("under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n"
     " * version 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    ("Released under the GNU AGPL v3.", ["AGPL-3.0-only"]), ("Released under the GPL.\n2 more", ["GPL"]),
    ("subject to the terms of the Mozilla Public\n# License, v. 2.0. If", ["MPL-2.0"]),
    ("made available under the terms of the Eclipse Public License v2.0 which", ["EPL-2.0"]),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0)", ["Apache-2.0", "MIT"]), ("# License\n\nCC0 1.0\n", ["CC0-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ('1. Definitions.\n\n"License" shall mean the terms and conditions for use, reproduction,\nand distribution as defined by '
     "Sections 1 through 9 of this document.", ["Apache-2.0"]),
    # The notice at the end of the licence text is a template.
    ("The GNU General Public License is a free, copyleft license for\nsoftware and other kinds of works.\n\nunder the terms of the GNU "
     "General Public License, either version 3 of the License, or any later version.\nuse the GNU Lesser General\n"
     "Public License instead of this License.", ["GPL-3.0-only"])])
def test_common_notices_and_texts(text, want):
    assert licences.licences(text)[0] == want


def test_a_long_licence_text_states_nothing_more():
    first, last = licences.TEXTS["gpl-3-text"]
    notice = "\nlicensed under the MIT License.\n"
    body = "some terms. " * 20_000
    for end in (last, "END OF TERMS AND CONDITIONS"):
        assert licences.licences(first + body + notice + body + end)[0] == ["GPL-3.0-only"]
        assert licences.licences(first + body + end + notice)[0] == ["GPL-3.0-only", "MIT"]
    assert licences.licences(first + notice)[0] == ["GPL-3.0-only", "MIT"]


def test_rules_alone_decide(monkeypatch):
    text = "Licensed under the MIT License. Licensed under the Apache License, version 2.0."
    assert licences.licences(text) == (["Apache-2.0", "MIT"], ["notice MIT", "notice Apache-2.0"])
    both = ["notice MIT", "notice Apache-2.0"]
    monkeypatch.setitem(licences.STARTING, "notice MIT", [("MIT", both[:1]), ("MIT AND Apache-2.0", both)])
    assert licences.licences(text)[0] == ["MIT AND Apache-2.0"]


@pytest.mark.parametrize("holder", ["name of the University", "name of Some Firm Inc.", "names of the authors", "name of " + "one and " * 60])
def test_bsd_names_any_holder(holder):
    text = " ".join(licences.SENTENCES[s] + "." for s in ("bsd-grant", "bsd-source", "bsd-binary"))
    text += (f" 3. Neither the {holder} nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission.")
    assert licences.licences(text)[0] == ["BSD-3-Clause"]


def test_licences_in_wrapped_and_unwrapped_lines():
    wrapped = "\n".join(licences.SENTENCES[s].replace(" of ", "\nof ") for s in ("mit-grant", "mit-condition", "mit-warranty"))
    assert licences.licences(wrapped + ".\n\nThe pictures\nLicensed under CC BY 4.0.")[0] == ["CC-BY-4.0", "MIT"]


def test_language_learns_and_reads_whole_texts(documents):
    rng = random.Random(7)
    styles = {"aa": "abcdef", "bb": "defghi", "cc": "ghijka"}
    made = [("".join(rng.choices(styles[lang] + "  ", k=rng.randint(40, 400))), lang) for lang in list(styles) * 40]
    docs = documents([t for t, _ in made], langs=[lang for _, lang in made])
    model = language.fit(docs.filter("doc_id % 5 != 0"), per_label=40)
    assert model[0] == list(styles)
    rows = documents(ODD + [t for t, _ in made], langs=[None] * len(ODD) + [lang for _, lang in made]).select(
        "doc_id", "text", "lang", language.predict(F.col("text"), model).alias("p")).collect()
    held_out = [r.p.label == r.lang for r in rows if r.lang and (r.doc_id - len(ODD)) % 5 == 0]
    assert sum(held_out) >= 0.9 * len(held_out)
    for r in rows:
        assert 0 <= r.p.score <= 1
        assert (r.p.label == "und") == (not re.search(r"[^\W\d_]", r.text or ""))
    # A text's prediction does not depend on the texts beside it.
    tagger, given = model[1], [made[0][0].encode() * 9, b"abc", made[1][0].encode()]
    assert abs(tagger.pooled(given)[0] - tagger.pooled(given[:1])[0]).max() < 1e-5


def test_empty_tables(documents, tokenizer):
    none = documents(["x"]).filter("doc_id < 0")
    assert language.fit(none) is None
    for result in (bpe.encode(none, tokenizer, ["doc_id"]), quality.ablations(quality.ledger(none)),
                   simhash.near_duplicates(none, 4, 4), passages.remove_repeated_passages(none, sketch_bits=20),
                   licences.recognise(none), none.select(language.predict(F.col("text"), None))):
        assert result.count() == 0


def test_repeated_and_missing_ids(documents):
    text = " ".join(str(i) for i in range(40))
    docs = documents([text, text, text, None], ids=[3, 3, None, None])
    assert sorted(r.component_id for r in simhash.near_duplicates(docs, 4, 4).filter("component_id IS NOT NULL").collect()) == [3, 3, 3]
    assert [r.n_removed for r in passages.remove_repeated_passages(docs, sketch_bits=20).collect()] == [0] * 4
    assert quality.ledger(docs).count() == 4
    digest = hashlib.sha256(text.encode()).hexdigest()
    assert passages.remove_repeated_passages(docs, sketch_bits=20).filter(F.sha2("kept_text", 256) == digest).count() == 3


@pytest.mark.parametrize("n", [10, 10**8])
def test_close_fingerprints_share_a_variant(n):
    rng, masks = random.Random(7), simhash.variant_masks(4, n)
    assert all(m.bit_count() >= 20 + 8 * (n > 10) for m in masks)
    for _ in range(2000):
        apart = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        assert any(apart & m == 0 for m in masks)


def test_crowded_variants_find_the_same_links(documents, monkeypatch):
    docs = documents(texts(8))
    want = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, 4, 4).collect()}
    monkeypatch.setattr(simhash, "CROWDED", 0)
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, 4, 4).collect()} == want
