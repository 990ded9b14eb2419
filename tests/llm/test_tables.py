"""Operators on pages, vectors and sources against brute-force versions."""

import hashlib
import io
import math
import random
import zipfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelens.llm import buckets, mixing, url_filter, vector_links, web_archive

RULES = [("net", "/", "block"), ("good.net", "/en/", "allow"), ("bad.com", "/de/", "block"), ("org", "/fr/", "allow")]


def links(*hosts):
    return "".join(f'<p><A class=x href="{h}">a</a>' for h in hosts)


def test_rules_and_url_parts(spark):
    urls = {"http://A.Good.NET/en/x?y": ("a.good.net", "/en/x", "good.net/en/", "allow"),
            "http://good.net/de/": ("good.net", "/de/", "net/", "block"), "http://good.net": ("good.net", "", None, "allow"),
            "http://notnet/": ("notnet", "/", None, "allow"), "x://net/#f": ("net", "/", "net/", "block"),
            "http://b.org?a=/fr/": ("b.org", "", None, "allow"), "http://b.org/fr/://c": ("b.org", "/fr/://c", "org/fr/", "allow"),
            "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, None, "h") for i, u in enumerate(urls)], "page_id int, url string, html string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, RULES).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_filter.judge_pages(pages.filter("page_id < 0"), RULES).count() == 0


def test_distrust_flows_against_links(spark):
    pages = [("http://spam.net/", ""), ("http://farm.com/", links("http://spam.net/a", "//spam.net/b", "/own")),
             ("http://ring.com/", links("https://farm.com/")), ("http://x.org/fr/", links("http://friend.com/?q")),
             ("http://friend.com/", links("http://other.com")), ("http://other.com/", ""), ("http://lone.com/", links("/a"))]
    table = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id long, url string, html string")
    rows = {r.host: r for r in url_filter.judge_pages(table, RULES).collect()}
    assert {h for h, r in rows.items() if r.verdict == "block"} == {"spam.net", "farm.com", "ring.com"}
    assert rows["friend.com"].trust > rows["other.com"].trust > 0
    # The power iteration by hand: seed x.org, then two links.
    assert rows["friend.com"].trust == pytest.approx(0.15 * 0.85, abs=1e-4)
    assert rows["ring.com"].distrust == pytest.approx(0.15 * 0.85**2, abs=1e-4)


def test_linked_hosts_without_pages_are_seeds(spark):
    pages = [("http://farm.com/", links("http://spam.net/")), ("http://fan.com/", links("http://x.org/fr/")),
             ("http://x.org/", links("http://friend.com/")), ("http://friend.com/", ""),
             # A link to a page that no rule fits doesn't clear a host.
             ("http://bad.com/de/", ""), ("http://near.com/", links("http://bad.com/"))]
    table = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id long, url string, html string")
    rows = {r.host: r for r in url_filter.judge_pages(table, RULES).collect()}
    assert {h for h, r in rows.items() if r.verdict == "block"} == {"farm.com", "bad.com", "near.com"}
    assert rows["friend.com"].trust > 0


@pytest.mark.parametrize("seeds", [1, 3000])
def test_distrust_fades_alike_from_few_and_many_seeds(spark, seeds):
    pages = [(f"http://s{i}.net/", "") for i in range(seeds)]
    pages += [("http://h1.com/", links("http://s0.net/"))] + [(f"http://h{i}.com/", links(f"http://h{i - 1}.com/") * 9) for i in range(2, 7)]
    table = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id long, url string, html string")
    allowed = url_filter.judge_pages(table, RULES).filter("verdict = 'allow'").collect()
    assert {r.host for r in allowed} == {f"h{i}.com" for i in range(3, 7)}


def test_scores_equal_a_dense_power_iteration(spark):
    rng = np.random.default_rng(3)
    hosts = [f"h{i}.{'net' if i % 7 == 0 else 'org' if i % 7 == 1 else 'com'}" for i in range(30)]
    targets = [rng.choice(30, 3, replace=False) for _ in hosts]
    html = [links(*[f"http://{hosts[t]}/fr/{k}" for t in own for k in range(1 + t % 2)]) + "<p>" + "x" * 200_000 * (i == 2) for i, own in enumerate(targets)]
    table = spark.createDataFrame([(i, f"http://{h}/fr/", html[i]) for i, h in enumerate(hosts)], "page_id long, url string, html string")
    flow = np.zeros((30, 30))
    for i, own in enumerate(targets):
        for t in own:
            flow[i, t] += (1 + t % 2) * (t != i)
    want = {}
    for way, matrix, seed in (("trust", flow, 1), ("distrust", flow.T, 0)):
        start = np.array([0.15 * (i % 7 == seed) for i in range(30)])
        shares, score = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1), start
        for _ in range(200):
            score = start + 0.85 * score @ shares
        want[way] = score
    for row in url_filter.judge_pages(table, RULES).collect():
        assert (row.trust, row.distrust) == pytest.approx((want["trust"][row.page_id], want["distrust"][row.page_id]), abs=2e-3)


def test_archived_ids_beyond_doubles(spark):
    first, html = 2**53 + 1, "<p>long enough to be stored once</p>" * 5
    table = spark.createDataFrame([(first, "u", html), (first + 2, "u", html), (None, "u", html), (-2**63, "u", "")],
                                  "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.refers_to for r in web_archive.archive_pages(spark, table).collect()}
    assert found == {first: None, first + 2: first, None: None, -2**63: None}


def test_archives_round_trip(spark):
    long = "<p>\u00e9</p>" * 40
    pages = [(5, "http://a/ b\u00e9\n", long), (3, None, long), (9, "u", long), (4, "u", None), (6, "u", ""), (7, "u", "short"),
             (8, "u", "short"), (None, "u", long), (2, "u", "y" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    found = web_archive.archive_pages(spark, table).collect()
    want = []
    for page, _, html in pages:
        payload = (html or "").encode()
        kind = ("revisit", 3) if html == long and page not in (3, None) else ("response", None)
        want.append((page, len(payload), hashlib.sha256(payload).hexdigest(), *kind))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in found)
    assert web_archive.archive_pages(spark, table.filter("page_id < 0")).count() == 0


@pytest.mark.parametrize("limit", [None, 10])
def test_members_of_plain_and_zip64_files(monkeypatch, limit):
    if limit:   # from here on every size and offset takes its 64-bit field
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        package.comment = b"a comment"
        package.writestr("first", b"1" * 50)
        package.writestr("packed", b"2" * 50, zipfile.ZIP_DEFLATED)
        package.writestr("last", b"3" * 70)
    places = web_archive.members(file)
    assert set(places) == {"first", "last"}
    for name, (start, size) in places.items():
        assert file.getvalue()[start:start + size] == zipfile.ZipFile(file).read(name)
    with pytest.raises(ValueError):
        web_archive.members(io.BytesIO(b"nothing"))


def plain_links(rows, threshold):
    unit = {}
    for i, (_, vector, label) in enumerate(rows):
        x = np.array([np.nan if v is None else v for v in vector or []], float)
        if label is not None and len(x) and np.isfinite(x).all() and x.any():
            unit[i] = x / np.linalg.norm(x)
    found = defaultdict(set)
    for a in unit:
        for b in unit:
            if a != b and rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= threshold:
                found[a].add(b)
    return found


@pytest.mark.parametrize("share", [2048, 5])
def test_vectors_equal_all_pairs(spark, monkeypatch, share):
    monkeypatch.setattr(buckets, "SHARE", share)
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(30):
        centre = rng.normal(size=48)
        for _ in range(rng.integers(1, 12)):
            rows.append((centre + rng.normal(scale=0.1, size=48)).tolist())
    rows = [(i, v, int(rng.integers(0, 2))) for i, v in enumerate(rows)]
    n = len(rows)
    odd = [None, [], [0.0] * 48, [None] + [1.0] * 47, [float("nan")] * 48, [float("inf")] * 48, [1.0, 2.0], [2.0, 4.0], [3.0]]
    rows += [(n + i, v, 0) for i, v in enumerate(odd + [rows[0][1]] * 20)] + [(n + 90, rows[0][1], None), (n + 91, None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    rows = [tuple(r) for r in table.orderBy("vec_id").collect()]
    want, ids = plain_links(rows, 0.98), [r[0] for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j in want[i])]) for i in range(len(rows))]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.close_vectors(table, 0.98).collect()}
    assert found == {v: (len(want[i]), ids[root[i]], root[i] == i) for i, v in enumerate(ids)}
    assert vector_links.close_vectors(table.filter("vec_id < 0"), 0.98).count() == 0


def weight(*values):
    return F.element_at(F.array(*map(F.lit, values)), (F.col("place") % len(values) + 1).cast("int"))


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choices(["a", "b", "B", "\u00e9", None], [50, 20, 10, 5, 5])[0], " w" * rng.randint(0, 60)) for i in range(4000)]
    rows += [(4000, "empty", None), (4001, "empty", " ")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix(docs, weight(5, 2, 1), share=1.5).collect()
    order = ["B", "a", "b", "empty", "\u00e9", None]
    sizes = {s: sum((t or "").count("w") for _, x, t in rows if x == s) for s in order}
    weights = dict(zip(order, [5, 2, 1, 5, 2, 1]))
    targets, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:    # share, cut at twice the size, share the rest again
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        for s in over or open_:
            targets[s] = 2 * sizes[s] if over else level * weights[s]
            left -= targets[s]
        open_ -= over or open_
    taken = defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken == r.copies * r.size and r.copies in (0, 1, 2)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 120 for s in order)
    assert sum(taken.values()) <= 1.5 * sum(sizes.values()) < sum(taken.values()) + 60
    again = mixing.mix(docs.repartition(7), weight(5, 2, 1), share=1.5)
    assert sorted(map(str, found)) == sorted(map(str, again.collect()))
    both = mixing.take(docs, again)
    assert both.columns == docs.columns and both.count() == sum(r.copies for r in found)


def test_taken_rows_keep_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a", "a b"), (None, None, "c"), (1, None, "d e"), (1, "a", "f")],
                                 "doc_id long, source string, text string")
    mixed = mixing.mix(docs, weight(1), share=9.0)
    assert sorted(r.text for r in mixing.take(docs, mixed).collect()) == sorted(["a b", "c", "d e", "f"] * 2)
    some = mixed.withColumn("copies", F.when(F.col("source") == "a", 1).otherwise(0))
    assert sorted(r.text for r in mixing.take(docs, some).collect()) == ["a b", "f"]


def test_mix_of_few_rows(spark):
    docs = spark.createDataFrame([(1, None, "a b"), (1, None, "a b"), (None, "x", None)], "doc_id long, source string, text string")
    assert sorted(r.taken for r in mixing.mix(docs, weight(1), share=9.0).collect()) == [0, 4, 4]
    assert mixing.mix(docs.filter("doc_id > 5"), weight(1), share=1.5).count() == 0


def test_more_vectors_have_more_buckets_and_stay_found():
    rng = np.random.default_rng(1)
    x, z = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, 500, 64)))
    z -= (z * x).sum(axis=1, keepdims=True) * x
    near = 0.98 * x + math.sqrt(1 - 0.98**2) * z / np.linalg.norm(z, axis=1, keepdims=True)
    for n in (10, 10**6, 10**10):
        assert math.prod(vector_links.hash_sizes(64, n)) >= n
        a, b = (vector_links.bucket_codes(v, 10, n).reshape(500, 10, 2) for v in (x, near))
        assert (a[:, :, :, None] == b[:, :, None]).any(axis=(1, 2, 3)).mean() >= 0.97
