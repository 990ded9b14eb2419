"""Hand-derived golden cases for both counting modes of the core analyses."""

import pytest

from fixtures import S, frame, load_t5, machines_t1, request_usage_t3, tasks_t2
from tracelens.plans import load, machines, recovery, resources, scheduling


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cpu_distribution_one_machine_per_capacity(spark):
    got = rows(machines.cpu_distribution(machines_t1(spark)), "cpus", "n_machines")
    assert got == [(0.25, 1), (0.5, 1), (1.0, 1)]


def test_availability_segments_intended(spark):
    got = rows(machines.availability_segments(machines_t1(spark)), "machine_id", "segment", "cpus",
               "time_on", "time_off")
    assert got == [(1, 0, 0.5, 900 * S, 100 * S), (2, 0, 1.0, 500 * S, 0), (2, 1, 0.5, 500 * S, 0),
                   (3, 0, 0.25, 600 * S, 400 * S)]


def test_availability_segments_literal_horizon(spark):
    got = rows(machines.availability_segments(machines_t1(spark), "literal"), "machine_id", "segment",
               "time_on", "time_off")
    assert got == [(1, 0, 900 * S, -300 * S), (2, 0, 500 * S, 0), (2, 1, 100 * S, 0), (3, 0, 600 * S, 0)]


@pytest.mark.parametrize("mode,pct", [("intended", 6.666667), ("literal", -11.111111)])
def test_power_lost(spark, mode, pct):
    r = machines.power_lost(machines_t1(spark), mode).collect()[0]
    assert r["total_cpu"] == pytest.approx(2.25)
    assert r["power_lost_pct"] == pytest.approx(pct, abs=1e-6)


def test_power_lost_single_row_horizon_machine_gives_null(spark):
    me = frame(spark, "machine_events", [
        {"time": 0, "machine_id": 1, "event_type": 0, "cpus": 0.5},
        {"time": 10 * S, "machine_id": 1, "event_type": 1, "cpus": 0.5},
        {"time": 900 * S, "machine_id": 2, "event_type": 0, "cpus": 1.0}])
    r = machines.power_lost(me, "literal").collect()[0]
    assert r["power_lost_pct"] is None and r["lost_cpu"] is None


def test_class_distribution_counts_rows_and_tasks(spark):
    got = rows(scheduling.task_class_distribution(tasks_t2(spark)), "scheduling_class", "n_events", "n_tasks")
    assert got == [(0, 8, 2), (2, 4, 2)]


@pytest.mark.parametrize("mode,want", [("intended", [(0, 0.5), (2, 0.0)]),
                                       ("literal", [(0, 0.125), (2, 0.0)])])
def test_eviction_probability(spark, mode, want):
    got = rows(scheduling.eviction_probability(tasks_t2(spark), mode), "scheduling_class", "probability")
    assert got == want


def test_machines_per_job(spark):
    assert rows(scheduling.machines_per_job(tasks_t2(spark)), "n_machines", "n_jobs") == [(1, 1), (2, 1)]


def test_task_transitions_both_modes(spark):
    te = tasks_t2(spark)
    assert rows(recovery.task_transitions(te), "delay_us", "machine_changed") == [(10 * S, 0), (30 * S, 1)]
    assert rows(recovery.task_transitions(te, "literal"), "delay_us", "machine_changed") == [
        (10 * S, 0), (20 * S, 0), (60 * S, 0)]


@pytest.mark.parametrize("mode,n,mean,std,lo,hi,pct", [
    ("intended", 2, 20, 10, 10, 30, 50.0),
    ("literal", 3, 30, 21.602469, 10, 60, 0.0)])
def test_failure_recovery(spark, mode, n, mean, std, lo, hi, pct):
    r = recovery.failure_recovery(tasks_t2(spark), mode).collect()[0]
    assert r["n"] == n and r["min_us"] == lo * S and r["max_us"] == hi * S
    assert r["mean_us"] == pytest.approx(mean * S) and r["stddev_us"] == pytest.approx(std * S, rel=1e-6)
    assert r["changed_pct"] == pytest.approx(pct)


def test_failure_recovery_without_transitions(spark):
    te = frame(spark, "task_events", [{"time": 1, "job_id": 1, "task_index": 0, "machine_id": 1,
                                       "event_type": 1, "priority": 0}])
    r = recovery.failure_recovery(te).collect()[0]
    assert r["n"] == 0 and r["n_changed"] == 0 and r["changed_pct"] is None and r["mean_us"] is None


def test_usage_per_request_three_versions(spark):
    te, tu = request_usage_t3(spark)
    assert rows(resources.usage_per_request(te, tu, ("cpu",)), "requested", "avg_used", "std_used") == [
        (0.12, 0.25, 0.125), (0.5, 0.25, 0.0)]
    assert rows(resources.usage_per_request_exact(te, tu, ("cpu",)), "requested", "avg_used", "std_used") == [
        (0.1171875, 0.375, 0.0), (0.125, 0.125, 0.0), (0.5, 0.25, 0.0)]
    got = resources.usage_per_request_rounded(te, tu, ("cpu",)).collect()
    got = sorted(((r["requested"] if r["requested"] is not None else -1.0), r["avg_used"], r["std_used"])
                 for r in got)
    assert got == [(-1.0, 0.5, 0.0), (0.12, 0.38, 0.0), (0.13, 0.13, 0.0), (0.5, 0.25, 0.0)]


def test_usage_timeline_worked_example(spark):
    tu = frame(spark, "task_usage", [
        {"start_time": 1, "end_time": 3, "job_id": 1, "task_index": 0, "machine_id": 1, "cpu_rate": 1.0},
        {"start_time": 2, "end_time": 4, "job_id": 1, "task_index": 1, "machine_id": 1, "cpu_rate": 1.0}])
    got = rows(load.usage_timeline(tu, ("cpu",)), "start_time", "end_time", "usage")
    assert got == [(1, 2, 1.0), (2, 3, 2.0), (3, 4, 1.0)]


def test_usage_timeline_gap_is_exactly_zero(spark):
    tu = frame(spark, "task_usage", [
        {"start_time": 0, "end_time": 10, "job_id": 1, "task_index": 0, "machine_id": 1, "cpu_rate": 0.1},
        {"start_time": 5, "end_time": 10, "job_id": 1, "task_index": 1, "machine_id": 1, "cpu_rate": 0.2},
        {"start_time": 20, "end_time": 30, "job_id": 1, "task_index": 2, "machine_id": 1, "cpu_rate": 0.3}])
    got = rows(load.usage_timeline(tu, ("cpu",)), "start_time", "usage")
    assert got[2] == (10, 0.0)
    assert got[1][1] == pytest.approx(0.3)


@pytest.mark.parametrize("mode,want", [
    ("intended", [(0.0, 1, 1), (0.25, 0, 1), (0.5, 0, 1), (0.75, 1, 2), (1.0, 2, 4)]),
    ("literal", [(0.0, 1, 1), (0.25, 0, 1), (0.5, 0, 1), (0.75, 0, 1), (1.0, 2, 3)])])
def test_eviction_curve(spark, mode, want):
    me, te, tu = load_t5(spark)
    curve = load.eviction_curve_from_intervals(load.interval_evictions(me, te, tu, mode, ("cpu",)))
    assert rows(curve, "utilization", "n_evictions", "cum_evictions") == want
    assert rows(load.eviction_curve_clipped(curve), "utilization") == [(u,) for u, _, _ in want]


def test_eviction_cascades_split_after_a_longer_pause(spark):
    times = [(1, 0, 100), (1, 1, 400), (2, 0, 400), (1, 0, 700), (1, 0, 700), (3, 0, 1001)]
    te = frame(spark, "task_events", [
        {"time": t * S, "job_id": j, "task_index": i, "machine_id": 7, "event_type": 2, "priority": 0}
        for j, i, t in times])
    got = rows(scheduling.eviction_cascades(te), "start_time", "end_time", "n_evictions", "n_tasks", "n_jobs")
    assert got == [(100 * S, 700 * S, 4, 3, 2), (1001 * S, 1001 * S, 1, 1, 1)]


def test_utilization_quantiles_weigh_by_time(spark):
    me, _, tu = load_t5(spark)
    got = rows(load.machine_utilization_quantiles(me, tu).filter("machine_id = 1"), "observed_us",
               "p50_utilization", "p95_utilization")
    # 0 for 10, 0.25 for 10, 0.5 for 20 and 1 for 10 of 50.
    assert got == [(50, 0.5, 1.0)]
