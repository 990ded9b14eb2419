"""Learned views, on small made-up tables with a known pattern."""

import pytest

from fixtures import S, frame
from tracelens.plans import models
from tracelens.schema import US_PER_HOUR, WINDOW_START


def test_risk_follows_the_evictions_of_each_class(spark):
    # Four in five tasks of class 0 are evicted, one in ten of class 3.
    tasks = [(i, cls, i % every[0] < every[1]) for cls, every in ((0, (5, 4)), (3, (10, 1))) for i in range(200)]
    rows = frame(spark, "task_events", [
        {"time": 700 * S, "job_id": cls, "task_index": i, "event_type": e, "scheduling_class": cls, "priority": 1, "cpu_request": 0.25}
        for i, cls, evicted in tasks for e in ((1, 2) if evicted else (1, 4))])
    scored = models.eviction_risk_model(rows).collect()
    assert len({(r.job_id, r.task_index) for r in scored}) == len(scored) == 400
    risk = {cls: {round(r.risk, 6) for r in scored if r.scheduling_class == cls} for cls in (0, 3)}
    assert all(len(values) == 1 for values in risk.values())
    assert risk[0].pop() == pytest.approx(0.8, abs=0.05) and risk[3].pop() == pytest.approx(0.1, abs=0.05)
    assert sum(r.risk for r in scored) == pytest.approx(sum(r.evicted for r in scored), rel=1e-3)


def test_machines_with_the_same_day_share_a_profile(spark):
    # Machines 0 to 4 are busy at hour 3, the others, less so, at hour 15.
    machines = frame(spark, "machine_events", [{"time": 0, "machine_id": m, "event_type": 0, "cpus": 0.5, "memory": 1.0} for m in range(10)])
    usage = frame(spark, "task_usage", [
        {"start_time": WINDOW_START + (day * 24 + hour) * US_PER_HOUR, "end_time": WINDOW_START + (day * 24 + hour + 1) * US_PER_HOUR,
         "job_id": 1, "task_index": m, "machine_id": m, "cpu_rate": rate, "canonical_memory_usage": 0.25}
        for m in range(10) for day in range(2) for hour, rate in (((3, 0.5), (4, 0.125)) if m < 5 else ((15, 0.25), (16, 0.125)))])
    got = {r.machine_id: tuple(r)[1:] for r in models.machine_load_profiles(machines, usage, k=2).collect()}
    assert got == {m: (1, 0.625, 0.25, 3) if m < 5 else (0, 0.375, 0.25, 15) for m in range(10)}
