"""Task runs, and what is judged by them, on small tables written out by hand."""

import random
import tracemalloc

import pandas as pd
import pytest

from fixtures import S, frame
from tracelens.operators import grid_averages
from tracelens.plans import consistency, load, placement, recommendations, resources, runs


def events(spark, rows):
    """Task events from ``(seconds, event type, machine, class)`` of one task."""
    return frame(spark, "task_events", [
        {"time": t * S, "job_id": 1, "task_index": 0, "event_type": e, "machine_id": m, "scheduling_class": c, "priority": 0}
        for t, e, m, c in rows])


def test_runs_end_at_their_first_end_event(spark):
    rows = events(spark, [
        (610, 5, 1, 0),                       # ends nothing: no run yet
        (620, 1, None, None), (620, 1, 7, 2), (620, 1, 7, 2), (620, 4, 7, 0),   # starts and ends at once
        (625, 3, 7, 0),                       # the run is over already
        (630, 1, 8, 1), (635, 8, 8, 3),       # an update doesn't end it, the next start does not either
        (640, 1, 9, 1), (650, 3, 9, 1), (650, 2, 9, 1)])
    got = sorted(tuple(r)[2:] for r in runs.task_runs(rows).collect())
    assert got == [(1, 7, 2, 0, 620 * S, 620 * S, 4), (2, 8, 1, 0, 630 * S, None, None), (3, 9, 1, 0, 640 * S, 650 * S, 2)]


def test_usage_before_any_run_is_kept(spark):
    usage = frame(spark, "task_usage", [
        {"start_time": s * S, "end_time": e * S, "job_id": 1, "task_index": i, "machine_id": 7, "cpu_rate": 0.5}
        for s, e, i in [(600, 610, 0), (620, 630, 0), (620, 630, 0), (640, 630, 0), (620, 630, 5)]])
    rows = runs.wasted_compute(events(spark, [(620, 1, 7, 2), (630, 2, 7, 2)]), usage).collect()
    assert {(r.scheduling_class, r.end_event): (r.n_runs, r.cpu_seconds, r.mem_seconds, r.cpu_pct) for r in rows} == \
        {(None, None): (0, 10.0, 0.0, 100.0), (2, 2): (1, 10.0, 0.0, 100.0)}


def test_unfinished_runs_count_as_at_risk(spark):
    rows = frame(spark, "task_events", [
        {"time": t * S, "job_id": 1, "task_index": i, "event_type": e, "scheduling_class": 0, "priority": 0}
        for i, (start, end, e1) in enumerate([(700, 710, 2), (700, 720, 4), (700, 730, 2), (700, None, None)])
        for t, e in [(start, 1), (end, e1)] if t])
    got = sorted(tuple(r) for r in runs.run_survival(rows).collect())
    assert got == [(0, 10 * S, 4, 1, pytest.approx(0.75)), (0, 30 * S, 2, 1, pytest.approx(0.375))]


def test_survival_is_zero_once_all_are_evicted(spark):
    rows = events(spark, [(700, 1, 1, None), (710, 2, 1, None), (720, 1, 1, None), (735, 2, 1, None)])
    assert sorted(tuple(r) for r in runs.run_survival(rows).collect()) == [(None, 10 * S, 2, 1, 0.5), (None, 15 * S, 1, 1, 0.0)]


def test_grid_averages_weigh_changes_by_their_time(spark):
    changes = spark.createDataFrame([("a", -5, 2), ("a", 5, 4), ("a", 25, -6)], "k string, t long, v int").selectExpr(
        "k", "t", "cast(v as decimal(28,18)) v")
    grid = spark.createDataFrame([(k, c) for k in "ab" for c in range(4)], "k string, cell long")
    got = {(r.k, r.cell): r.v for r in grid_averages(changes, grid, key="k", values=["v"], start=0, width=10).collect()}
    assert got == {("a", 0): 4.0, ("a", 1): 6.0, ("a", 2): 3.0, ("a", 3): 0.0, **{("b", c): 0.0 for c in range(4)}}


def test_contradicting_rows_are_set_aside(spark, tmp_path):
    tables = {
        "machine_events": [{"time": t * S, "machine_id": 7, "event_type": e} for t, e in [(0, 0), (700, 1), (700, 0), (800, 0)]],
        "machine_attributes": [{"time": 0, "machine_id": m, "attribute_name": "a", "attribute_deleted": 0} for m in (7, 8)],
        "job_events": [{"time": 0, "job_id": 1, "event_type": 0}],
        "task_events": [{"time": 650 * S, "job_id": j, "task_index": 0, "event_type": 1, "machine_id": m, "priority": 0}
                        for j, m in [(1, 7), (2, None)]],
        "task_constraints": [{"time": 0, "job_id": 3, "task_index": 0, "comparison_operator": 0, "attribute_name": "a"}] * 2,
        "task_usage": [{"start_time": t * S, "end_time": 900 * S, "job_id": j, "task_index": 0, "machine_id": m, "cpu_rate": 0.5}
                       for t, j, m in [(650, 1, 7), (640, 1, 7), (660, 1, 9), (660, 1, 9), (660, 2, 9), (750, 1, 7), (800, 1, 7), (760, 3, 7)]]}
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {r.check_name: (r.n_rows, r.n_bad) for r in
              consistency.trace_consistency_job(spark, str(tmp_path), f"{tmp_path}/aside").collect()}
    assert counts == {"event_without_job": (2, 1), "constraint_without_task": (2, 2), "attribute_without_machine": (2, 1),
                      "usage_without_run": (8, 2), "usage_on_other_machine": (8, 2), "usage_while_removed": (8, 2)}
    aside = spark.read.parquet(f"{tmp_path}/aside")
    assert sorted((r.start_time // S, r.job_id) for r in aside.filter("check_name = 'usage_while_removed'").collect()) == [(750, 1), (760, 3)]
    assert {r.cpu_rate for r in aside.filter("check_name = 'usage_on_other_machine'").collect()} == {0.5}


def test_eligible_machines_do_not_depend_on_the_parts(spark):
    rng = random.Random(4)
    values = [None, "", "3", "12", "-4", "c", " c", "C"]
    attributes = frame(spark, "machine_attributes", [
        {"time": rng.randint(0, 9), "machine_id": rng.randint(1, 12), "attribute_name": rng.choice("ab"),
         "attribute_value": rng.choice(values), "attribute_deleted": rng.choice([0, 0, 0, 1])} for _ in range(150)])
    constraints = frame(spark, "task_constraints", [
        {"time": rng.randint(0, 10), "job_id": rng.randint(1, 40), "task_index": 0, "comparison_operator": rng.randint(0, 3),
         "attribute_name": rng.choice("abx"), "attribute_value": rng.choice(values)} for _ in range(80)])

    def count(task, time):
        """One task by definition: every machine's latest values at the time, judged one by one."""
        wanted = {(c.comparison_operator, c.attribute_name, c.attribute_value or "") for c in constraint_rows if c.job_id == task}
        n = 0
        for machine in {a.machine_id for a in attribute_rows if a.time <= time}:
            known = {}
            for a in sorted((a for a in attribute_rows if a.machine_id == machine and a.time <= time),
                            key=lambda a: (a.time, a.attribute_deleted, a.attribute_value or "")):
                known[a.attribute_name] = "" if a.attribute_deleted else a.attribute_value or ""
            n += all(placement.satisfies(known.get(name, ""), op, value) for op, name, value in wanted)
        return len(wanted), n

    attribute_rows, constraint_rows = attributes.collect(), constraints.collect()
    first = {}
    for c in constraint_rows:
        first[c.job_id] = min(c.time, first.get(c.job_id, c.time))
    want = {task: count(task, time) for task, time in first.items()}
    assert len({n for _, n in want.values()}) > 3
    for parts in (1, 3):
        got = placement.constraint_eligible_machines(constraints, attributes, parts).collect()
        assert {r.job_id: (r.n_constraints, r.n_eligible) for r in got} == want and len(got) == len(want)


def test_without_attributes_no_machine_is_eligible(spark):
    constraints = frame(spark, "task_constraints", [
        {"time": 1, "job_id": 1, "task_index": 0, "comparison_operator": 1, "attribute_name": "a", "attribute_value": "x"}])
    other = [{"time": 0, "machine_id": m, "attribute_name": "b", "attribute_value": "x", "attribute_deleted": 0} for m in range(9)]
    for rows, n in (([], 0), (other, 9)):
        got = placement.constraint_eligible_machines(constraints, frame(spark, "machine_attributes", rows), parts=3).collect()
        assert [tuple(r) for r in got] == [(1, 0, 1, n)]


def test_recommendation_is_the_exact_quantile(spark):
    jobs = frame(spark, "job_events", [{"time": 0, "job_id": j, "event_type": 0, "logical_job_name": n}
                                       for j, n in [(1, "b"), (1, "a"), (2, "a"), (3, "A"), (4, None)]])
    tasks = [(1 + i % 2, i) for i in range(40)]
    requests = frame(spark, "task_events", [{"time": 0, "job_id": j, "task_index": i, "event_type": 0, "priority": 0, "cpu_request": 0.25}
                                            for j, i in tasks + [(3, 0)]])
    usage = frame(spark, "task_usage", [{"start_time": 0, "end_time": 1, "job_id": j, "task_index": i, "machine_id": 1, "maximum_cpu_rate": i / 64}
                                        for j, i in tasks + [(3, 0)]])
    rows = recommendations.request_recommendations(jobs, requests, usage).collect()
    assert [tuple(r) for r in rows] == [("a", "cpu", 2, 40, 0.25, 37 / 64, 37 / 16)]


def test_order_of_rows_does_not_move_a_task_to_another_request(spark):
    # The mean of these requests is a tie of the rounding to 0.01; sums of doubles differ by their order.
    values = [0.1, 0.2, 0.3, 0.7, 0.35, 0.02, 0.005]
    values.append(round(0.125 * 8 - sum(values), 3))
    usage = frame(spark, "task_usage", [{"start_time": 0, "end_time": 1, "job_id": 1, "task_index": 0, "machine_id": 1, "cpu_rate": 0.5}])
    keys = set()
    for seed in range(4):
        random.Random(seed).shuffle(values)
        rows = frame(spark, "task_events", [{"time": 0, "job_id": 1, "task_index": 0, "event_type": 0, "priority": 0, "cpu_request": v}
                                            for v in values]).coalesce(1)
        keys |= {(f.__name__, r.requested) for f in (resources.usage_per_request, resources.usage_per_request_rounded)
                 for r in f(rows, usage, ("cpu",)).collect()}
    assert keys == {("usage_per_request", 0.12), ("usage_per_request_rounded", 0.13)}


def test_quantiles_of_usage_that_ends_after_the_window(spark):
    machines = frame(spark, "machine_events", [{"time": 0, "machine_id": 1, "event_type": 0, "cpus": 1.0}])
    usage = frame(spark, "task_usage", [{"start_time": 0, "end_time": 2**63 - 1, "job_id": 1, "task_index": 0, "machine_id": 1, "cpu_rate": 0.5}])
    assert [r.p95_utilization for r in load.machine_utilization_quantiles(machines, usage).collect()] == [0.5]


def test_sets_of_constraints_take_little_memory():
    machines = pd.DataFrame([(m, 0, "a", str(m)) for m in range(50)], columns=["machine_id", "time", "attribute_name", "value"])
    n = 3000
    asked = pd.DataFrame({"set_id": [f"{i:064d}" for i in range(n)], "time": 5, "constraints": [
        [dict(comparison_operator=0, attribute_name="a", value=str(i % 60))] for i in range(n)]})
    tracemalloc.start()
    counted = placement.count_asked(machines, asked)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted["n"].tolist() == [int(i % 60 < 50) for i in range(n)]
    assert peak < 1000 * n
