"""Causes of evictions, noisy neighbours, failing machines and slower jobs, on small made-up tables."""

import random
import statistics

import pytest

from fixtures import S, frame
from tracelens.operators import greatest_near
from tracelens.plans import causes, interference, regressions, runs
from tracelens.schema import AFTER_WINDOW


def test_greatest_near_equals_a_look_at_every_event(spark):
    rng = random.Random(1)
    times = [*range(60), AFTER_WINDOW - 3, AFTER_WINDOW]
    events = [(rng.choice("ab"), rng.choice(times), rng.randint(0, 6), rng.randint(0, 3)) for _ in range(60)]
    points = [(i, rng.choice("abc"), rng.choice(times), rng.randint(0, 3)) for i in range(150)]
    got = {}
    for r in greatest_near(spark.createDataFrame(points, "id int, k string, t long, who int"),
                           spark.createDataFrame(events, "k string, t long, v int, who int"),
                           keys=["k"], time="t", within=4, value="v", owner=["who"]).collect():
        got.setdefault(r.id, []).append(r.near)
    for i, k, t, who in points:
        near = [v for k2, t2, v, who2 in events if k2 == k and abs(t2 - t) <= 4 and who2 != who]
        assert len(got[i]) == 2
        assert max((v for v in got[i] if v is not None), default=None) == max(near, default=None)


def test_a_task_does_not_preempt_itself(spark):
    rows = [(700, 1, 0, 2, 3), (701, 1, 0, 1, 9), (702, 2, 0, 1, 3), (2000, 1, 0, 2, 3), (1700, 3, 0, 1, 4)]
    tasks = frame(spark, "task_events", [{"time": t * S, "job_id": j, "task_index": i, "event_type": e, "machine_id": 1, "priority": p}
                                         for t, j, i, e, p in rows])
    machines = frame(spark, "machine_events", [{"time": t * S, "machine_id": 1, "event_type": e, "cpus": 0.5} for t, e in [(0, 0), (1000, 1)]])
    usage = frame(spark, "task_usage", [{"start_time": s * S, "end_time": e * S, "job_id": 1, "task_index": 0, "machine_id": 1, "cpu_rate": 0.3}
                                        for s, e in [(600, 700), (650, 700), (2000, 2100), (1900, 2100)]])
    got = {r.time // S: (r.machine_removed, r.preempted, r.overloaded) for r in causes.eviction_causes(machines, tasks, usage).collect()}
    assert got == {700: (True, False, True), 2000: (False, True, False)}


def test_neighbours_in_spans_of_any_length(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(250):
        start = rng.randint(0, 5000) * S
        end = rng.choice([start, start + S, start + 300 * S, start + rng.randint(1, 9000) * S, AFTER_WINDOW if rng.random() < 0.02 else start + S])
        rows.append({"start_time": start, "end_time": end, "job_id": rng.randint(1, 6), "task_index": 0, "machine_id": rng.randint(1, 2),
                     "cpu_rate": rng.choice([None, 0.0, 0.25, 0.5]), "cycles_per_instruction": rng.choice([None, 1.0, 1.0, 1.0, 1.0, 1.5, 3.0])})
    got = {(r.job_id, r.suspect_job_id): (r.n_slow, r.slow_us) for r in
           interference.noisy_neighbours(frame(spark, "machine_events", []), frame(spark, "task_usage", rows), k=1).collect()}
    want = {}
    rows = [r for r in rows if r["end_time"] > r["start_time"]]
    for r in rows:
        values = [x["cycles_per_instruction"] for x in rows if x["job_id"] == r["job_id"] and x["cycles_per_instruction"]]
        if not r["cycles_per_instruction"] or r["cycles_per_instruction"] <= statistics.mean(values) + statistics.pstdev(values):
            continue
        used = {}
        for x in rows:
            shared = min(r["end_time"], x["end_time"]) - max(r["start_time"], x["start_time"])
            if x["machine_id"] == r["machine_id"] and x["job_id"] != r["job_id"] and shared > 0 and x["cpu_rate"]:
                used[x["job_id"]] = used.get(x["job_id"], 0) + int(x["cpu_rate"] * 4) * shared
        suspect = min(used, key=lambda j: (-used[j], j)) if used else None
        n, us = want.get((r["job_id"], suspect), (0, 0))
        want[r["job_id"], suspect] = n + 1, us + r["end_time"] - r["start_time"]
    assert got == {k: (n, us if us <= AFTER_WINDOW else None) for k, (n, us) in want.items()} and len(got) > 10


def test_a_value_at_the_limit_is_not_slow(spark):
    # One of five values that differs lies exactly two deviations above the mean.
    rows = frame(spark, "task_usage", [{"start_time": 0, "end_time": S, "job_id": 1, "task_index": i, "machine_id": 1,
                                        "cycles_per_instruction": v} for i, v in enumerate([1.1, 1.1, 1.1, 1.1, 1.7])])
    assert interference.noisy_neighbours(frame(spark, "machine_events", []), rows).collect() == []


def test_machines_are_judged_by_the_jobs_they_run(spark):
    # Job 1 fails everywhere, job 2 only on machine 8.
    ends = [(1, 0, 7, 3), (1, 1, 8, 3), (2, 0, 7, 4), (2, 1, 8, 3), (2, 2, None, 4)]
    tasks = frame(spark, "task_events", [{"time": t * S, "job_id": j, "task_index": i, "event_type": e, "machine_id": m, "priority": 0}
                                         for j, i, m, end in ends for t, e in [(700, 1), (800, end)]])
    got = {r.machine_id: tuple(r)[1:] for r in runs.failure_prone_machines(tasks).collect()}
    assert got == {7: (2, 1, pytest.approx(4 / 3), pytest.approx(3 / 4)), 8: (2, 2, pytest.approx(4 / 3), pytest.approx(3 / 2))}


def test_runs_are_compared_with_all_earlier_ones(spark):
    rng = random.Random(3)
    jobs = [(j, rng.choice(["a", "A", "b"]), 600 + rng.randint(0, 30), rng.randint(0, 50)) for j in range(120)]
    events = frame(spark, "job_events", [{"time": t * S, "job_id": j, "event_type": e, "logical_job_name": n}
                                         for j, n, start, length in jobs for t, e in [(start, 1), (start, 1), (start + length, 4)]])
    usage = frame(spark, "task_usage", [{"start_time": 0, "end_time": S, "job_id": j, "task_index": 0, "machine_id": 1, "cpu_rate": j % 7 / 8}
                                        for j, *_ in jobs if j % 3])
    got = {r.job_id: tuple(r)[1:] for r in regressions.recurring_job_regressions(events, usage).collect()}
    cpu = {j: j % 7 / 8 if j % 3 else 0.0 for j, *_ in jobs}
    want = {}
    for j, name, start, length in jobs:
        earlier = [(d * S, cpu[i]) for i, n, s, d in jobs if n == name and s < start]
        if earlier:
            durations, costs = zip(*earlier)
            want[j] = (name, len(earlier), length * S, statistics.median_low(durations), cpu[j], statistics.median_low(costs))
    assert got == want
