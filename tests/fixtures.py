"""Small trace tables built row by row for golden and property tests."""

from tracelens.schema import TABLES

S = 1_000_000  # one second in trace microseconds


def frame(spark, table, rows):
    """A DataFrame of ``table`` from dicts; missing columns are null."""
    schema = TABLES[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def machines_t1(spark):
    rows = []
    for mid, events in {
        1: [(0, 0, 0.5), (700, 1, 0.5), (800, 0, 0.5), (1600, 1, 0.5)],
        2: [(0, 0, 1.0), (1100, 2, 0.5)],
        3: [(900, 0, 0.25), (1200, 1, 0.25)],
        4: [(0, 0, None)],
    }.items():
        for t, e, c in events:
            rows.append({"time": t * S, "machine_id": mid, "event_type": e, "cpus": c})
    return frame(spark, "machine_events", rows)


def tasks_t2(spark):
    rows = []
    for (job, idx, cls), events in {
        (1, 0, 0): [(600, 0, None), (610, 1, 1), (620, 3, 1), (650, 1, 2)],
        (1, 1, 0): [(610, 1, 1), (630, 2, 1), (640, 1, 1), (700, 2, 1)],
        (2, 0, 2): [(610, 1, 3), (660, 3, 3), (670, 1, 3)],
        (3, 0, 2): [(615, 1, 2)],
    }.items():
        for t, e, m in events:
            rows.append({"time": t * S, "job_id": job, "task_index": idx, "machine_id": m,
                         "event_type": e, "scheduling_class": cls, "priority": 0})
    return frame(spark, "task_events", rows)


def request_usage_t3(spark):
    te = frame(spark, "task_events", [
        {"time": 1, "job_id": 1, "task_index": 0, "event_type": 0, "priority": 0, "cpu_request": 0.125},
        {"time": 2, "job_id": 1, "task_index": 0, "event_type": 1, "priority": 0, "cpu_request": 0.125},
        {"time": 1, "job_id": 1, "task_index": 1, "event_type": 0, "priority": 0, "cpu_request": 0.1171875},
        {"time": 1, "job_id": 2, "task_index": 0, "event_type": 0, "priority": 0, "cpu_request": 0.5},
        {"time": 1, "job_id": 3, "task_index": 0, "event_type": 0, "priority": 0, "cpu_request": None},
    ])
    tu = frame(spark, "task_usage", [
        {"start_time": 0, "end_time": 1, "job_id": 1, "task_index": 0, "machine_id": 1, "cpu_rate": 0.0625},
        {"start_time": 1, "end_time": 2, "job_id": 1, "task_index": 0, "machine_id": 1, "cpu_rate": 0.1875},
        {"start_time": 0, "end_time": 1, "job_id": 1, "task_index": 1, "machine_id": 1, "cpu_rate": 0.375},
        {"start_time": 0, "end_time": 1, "job_id": 2, "task_index": 0, "machine_id": 1, "cpu_rate": 0.25},
        {"start_time": 0, "end_time": 1, "job_id": 3, "task_index": 0, "machine_id": 1, "cpu_rate": 0.5},
    ])
    return te, tu


def load_t5(spark):
    me = frame(spark, "machine_events", [
        {"time": 0, "machine_id": 1, "event_type": 0, "cpus": 0.5},
        {"time": 0, "machine_id": 2, "event_type": 0, "cpus": 1.0},
        {"time": 0, "machine_id": 3, "event_type": 0, "cpus": 1.0},
    ])
    usage = [(1, 10, 30, 0.25), (1, 20, 40, 0.25), (1, 50, 60, 0.125), (2, 10, 20, 0.75), (3, 10, 20, 0.125)]
    tu = frame(spark, "task_usage", [
        {"start_time": s, "end_time": e, "job_id": 9, "task_index": i, "machine_id": m, "cpu_rate": v}
        for i, (m, s, e, v) in enumerate(usage)])
    evictions = [(1, 20), (1, 25), (1, 45), (1, 60), (2, 5), (2, 15)]
    te = frame(spark, "task_events", [
        {"time": t, "job_id": 5, "task_index": i, "machine_id": m, "event_type": 2, "priority": 0}
        for i, (m, t) in enumerate(evictions)])
    return me, te, tu
