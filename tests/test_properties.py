"""Properties checked against brute-force computations on small inputs."""

import os
import random
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import data_dir
from fixtures import frame
from tracelens.functions import round_half_even_exact, round_half_up
from tracelens.plans import approx, colocation, load, recovery, resources, scheduling
from tracelens.sources.result_store import ResultStore, ShapeMismatch
from tracelens.sources.tables import read_table


def test_exact_rounding_matches_python_on_ties(spark):
    # Values whose decimal form sits on a rounding tie, plus exact binary ties.
    vals = [0.125, 0.375, 0.295, 0.285, 0.0005, 1.0005, 2.675, 0.1171875, -0.125, -2.675, 1e-20,
            123456.785, 0.0, 5e15, 0.015, 0.025, 0.035, 0.045]
    vals += [k / 1000 + 0.0005 for k in range(0, 1000, 7)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for d in (2, 3, 4):
        got = [r[0] for r in df.select(round_half_even_exact(F.col("x"), d)).collect()]
        assert got == [round(v, d) for v in vals], d


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_exact_rounding_property(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_even_exact(F.col("x"), 3)).collect()]
    assert got == [round(x, 3) for x in xs]


def test_half_up_rounding_uses_shortest_decimal(spark):
    df = spark.createDataFrame([(0.125,), (0.1171875,), (0.375,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x", 2)).collect()] == [0.13, 0.12, 0.38, 2.68]


def test_result_store_semantics(spark):
    store = ResultStore(spark, os.path.join(tempfile.mkdtemp(), "store"))
    store.put_record("a", {"x": 1, "b": [1, 2]})
    store.put_record("a", {"x": 2})
    entries = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "n long, s string")
    store.append("l", entries, order_by=["n"])
    store.append("l", spark.createDataFrame([(9, "z")], "n long, s string"))
    with pytest.raises(ShapeMismatch):
        store.append("a", entries)
    with pytest.raises(ShapeMismatch):
        store.put_record("l", {"x": 1})
    got = sorted(tuple(r) for r in store.read().collect())
    assert got == [("a", 0, '{"x":2}'), ("l", 0, '{"n":1,"s":"a"}'), ("l", 1, '{"n":2,"s":"b"}'),
                   ("l", 2, '{"n":3,"s":"c"}'), ("l", 3, '{"n":9,"s":"z"}')]


def _exact_distinct(df, group, key_cols):
    return {tuple(r[:len(group)]): r[-1] for r in
            df.groupBy(*group).agg(F.count_distinct(*key_cols).alias("n")).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_counts_within_bounds(spark, folder):
    path = data_dir(folder)
    je, te = read_table(spark, path, "job_events"), read_table(spark, path, "task_events")
    got = {(r["entity"], r["scheduling_class"]): (r["n_events"], r["n_entities"])
           for r in approx.approx_class_distribution(je, te).collect()}
    exact = {(r["entity"], r["scheduling_class"]): (r["n_events"], r["n_entities"])
             for r in scheduling.class_distribution(je, te).collect()}
    assert got.keys() == exact.keys()
    for k, (ev, n) in exact.items():
        assert got[k][0] == ev
        assert got[k][1] == n if n < 100 else abs(got[k][1] - n) <= 0.05 * n
    daily = approx.approx_daily_activity(te).collect()
    rows = te.filter("time >= 600000000 and time < 9223372036854775807").withColumn(
        "day", F.floor((F.col("time") - 600000000) / 86400000000))
    ex_users = _exact_distinct(rows, ["day"], ["user"])
    ex_tasks = _exact_distinct(rows, ["day"], ["job_id", "task_index"])
    for r in daily:
        for got_n, want in ((r["n_users"], ex_users[(r["day"],)]), (r["n_tasks"], ex_tasks[(r["day"],)])):
            assert got_n == want if want < 100 else abs(got_n - want) <= 0.05 * want


def _rank_ok(values, q, v):
    n = len(values)
    return sum(x <= v for x in values) >= (q - 0.01) * n and sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_quantiles_within_rank_error(spark):
    path = data_dir("sf0.01")
    te, tu = read_table(spark, path, "task_events"), read_table(spark, path, "task_usage")
    delays = [r["delay_us"] for r in recovery.task_transitions(te).collect()]
    for r in recovery.reschedule_delay_quantiles(te).collect():
        assert r["n"] == len(delays) and _rank_ok(delays, r["quantile"], r["delay_us"])
    pairs = resources.request_usage_pairs(te, tu).filter("request IS NOT NULL AND used IS NOT NULL")
    groups = {}
    for r in pairs.select("resource", round_half_even_exact(F.col("request"), 2).alias("q"), "used").collect():
        groups.setdefault((r["resource"], r["q"]), []).append(r["used"])
    for r in resources.usage_quantiles_per_request(te, tu).collect():
        vals = groups[(r["resource"], r["requested"])]
        assert r["n_tasks"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50_used"]) and _rank_ok(vals, 0.95, r["p95_used"])


def _brute_components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, j, _, _ in rows:
        find(j)
    by_machine = {}
    for m, j, s, e in rows:
        by_machine.setdefault(m, []).append((j, s, e))
    for items in by_machine.values():
        for i, (ja, sa, ea) in enumerate(items):
            for jb, sb, eb in items[i + 1:]:
                if ja != jb and sa < eb and sb < ea:
                    parent[find(ja)] = find(jb)
    comps = {}
    for j in parent:
        comps.setdefault(find(j), set()).add(j)
    return {j: (min(c), len(c)) for c in comps.values() for j in c}


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_colocation_components_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(300):
        m, j, s = rnd.randrange(6), rnd.randrange(40), rnd.randrange(0, 1000)
        e = s + rnd.choice([-5, 0, 1, 10, 50, 120])  # includes empty and reversed spans
        rows.append((m, j, s, e))
    rows += rows[:10]  # repeated rows
    tu = frame(spark, "task_usage", [{"machine_id": m, "job_id": j, "task_index": 0, "start_time": s,
                                      "end_time": e} for m, j, s, e in rows])
    got = {r["job_id"]: (r["component"], r["component_size"])
           for r in colocation.job_colocation_components(tu).collect()}
    assert got == _brute_components(rows)


def test_colocation_components_on_trace_match_brute_force(spark):
    tu = read_table(spark, data_dir("sf0.01"), "task_usage")
    rows = [tuple(r) for r in tu.select("machine_id", "job_id", "start_time", "end_time").distinct().collect()]
    got = {r["job_id"]: (r["component"], r["component_size"])
           for r in colocation.job_colocation_components(tu).collect()}
    assert got == _brute_components(rows)


def test_usage_timeline_conserves_area(spark):
    path = data_dir("sf0.01")
    tu = read_table(spark, path, "task_usage")
    tl = load.usage_timeline(tu, ("cpu",))
    area = tl.agg(F.sum(F.col("usage") * (F.col("end_time") - F.col("start_time")))).first()[0]
    want = tu.filter("cpu_rate IS NOT NULL AND end_time > start_time").agg(
        F.sum(F.col("cpu_rate") * (F.col("end_time") - F.col("start_time")))).first()[0]
    assert area == pytest.approx(want, rel=1e-9)
    per = tl.groupBy("machine_id").agg(F.count("*").alias("n"), F.count_distinct("start_time").alias("d"))
    assert per.filter("n != d").count() == 0


def _brute_capacity_timeline(rows, t0=600_000_000):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and r[3] is not None]
    if not rows:
        return []
    horizon = max(r[1] for r in rows)
    pieces = []
    by_machine = {}
    for m, t, e, c in rows:
        by_machine.setdefault(m, []).append((t, e, c))
    for events in by_machine.values():
        events.sort()
        on, cap, clock = True, events[0][2], t0
        for t, e, c in events:
            if t < t0:
                on = e != 1
                continue
            if t > clock:
                pieces.append((clock, t, on, cap))
            clock = t
            if e == 0:
                on = True
            elif e == 1:
                on = False
            elif e == 2:
                cap = c
        if horizon > clock:
            pieces.append((clock, horizon, on, cap))
    cuts = sorted({p[0] for p in pieces} | {p[1] for p in pieces})
    steps = []
    for a, b in zip(cuts, cuts[1:]):
        live = [p for p in pieces if p[0] <= a < p[1] and p[2]]
        value = (sum(p[3] for p in live), len(live))
        if steps and steps[-1][2:] == value:
            steps[-1] = (steps[-1][0], b) + value
        else:
            steps.append((a, b) + value)
    return steps


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cluster_capacity_timeline_matches_simulation(spark, folder):
    from tracelens.plans import machines
    me = read_table(spark, data_dir(folder), "machine_events")
    want = _brute_capacity_timeline([tuple(r) for r in me.select("machine_id", "time", "event_type", "cpus")
                                     .collect()])
    got = sorted((r["start_time"], r["end_time"], r["online_cpus"], r["n_on"])
                 for r in machines.cluster_capacity_timeline(me).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[1] == w[1] and g[3] == w[3] and g[2] == pytest.approx(w[2])
