"""Cases that once lost rows, order or precision."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tracelens import streaming as S
from tracelens.operators.graph import connected_components
from tracelens.plans import load, machines, resources, scheduling
from tracelens.plans.jobs import store_lists, store_parallel_lists
from tracelens.schema import FAIL, SCHEDULE, TABLES, WINDOW_START
from tracelens.sources.ingest import incremental_ingest, ingested_parts
from tracelens.sources.result_store import ResultStore
from tracelens.sources.validation import parse_lines


def table(spark, name, rows):
    """Rows given as dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in TABLES[name]) for r in rows], TABLES[name])


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 400)] + [(5, i) for i in range(10, 60)] + [(None, 3), (7, 7)]
    nodes = spark.createDataFrame([(i,) for i in [3, 5, 7, *range(10, 60), *range(100, 401)]], "id long")
    found = {r.id: r.component for r in connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {3: 3, 5: 5, 7: 7} | {i: 5 for i in range(10, 60)} | {i: 100 for i in range(100, 401)}


def test_old_part_arriving_late_is_loaded(spark, tmp_path):
    landing = tmp_path / "landing" / "machine_events"
    landing.mkdir(parents=True)
    schemas = {"machine_events": TABLES["machine_events"]}
    for part in (1, 0):
        file = landing / f"part-{part:05d}-of-00002.csv"
        file.write_text(f"{part},5,0,,0.5,0.5\n")
        if part == 0:
            os.utime(file, (1_000_000_000, 1_000_000_000))
        incremental_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), schemas)
    found = ingested_parts(spark, str(tmp_path / "out"), ["machine_events"]).collect()
    assert sorted((r.part_number, r.n_rows) for r in found) == [(0, 1), (1, 1)]


def test_streamed_recovery_tells_neighbouring_machines_apart(spark, tmp_path):
    machine = 4_500_000_000_000_000_001
    rows = [dict(time=WINDOW_START + t, event_type=kind, machine_id=m, job_id=1, task_index=0, priority=0)
            for t, kind, m in ((1, FAIL, machine), (2, SCHEDULE, machine + 1), (3, FAIL, machine + 1), (5, SCHEDULE, machine + 1))]
    # The failure arrives after the row that follows it.
    for name, part in (("a", rows[1:]), ("b", rows[:1])):
        table(spark, "task_events", part).write.mode("append").parquet(str(tmp_path / "landing"))
        events = S.read_arriving(spark, str(tmp_path / "landing"), "task_events")
        S.run_until_caught_up(S.stream_failure_recovery(events, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    found = S.failure_recovery_table(spark, str(tmp_path / "out")).first()
    assert (found.n, found.n_changed, found.min_us, found.max_us) == (2, 1, 1, 2)


def test_means_do_not_depend_on_row_order(spark):
    events = table(spark, "task_events", [dict(time=i, job_id=i // 9, task_index=0, event_type=0, priority=0,
                                               cpu_request=(0.0017969, 0.1, 0.2, 0.7)[i % 4]) for i in range(360)])
    usage = table(spark, "task_usage", [dict(start_time=0, end_time=1, job_id=i, task_index=0, machine_id=1, cpu_rate=0.1 * i)
                                        for i in range(40)])
    one, seven = ([tuple(r) for r in resources.usage_per_request_exact(events.repartition(n), usage.repartition(n), ("cpu",))
                   .select("resource", "requested").orderBy("requested").collect()] for n in (1, 7))
    assert one == seven and len(one) == 4


def test_capacity_steps_always_differ(spark):
    changes = [(i, m, kind, cpus) for i in range(1, 40) for m, cpus in enumerate((0.1, 0.2, 0.9))
               for kind in ((1, 0)[(i + m) % 2],)]
    events = table(spark, "machine_events", [dict(time=WINDOW_START + i, machine_id=m, event_type=kind, cpus=cpus)
                                             for i, m, kind, cpus in changes])
    steps = [(r.online_cpus, r.n_on) for r in machines.cluster_capacity_timeline(events).orderBy("start_time").collect()]
    assert len(steps) > 2 and all(a != b for a, b in zip(steps, steps[1:]))


def test_no_power_lost_without_capacity(spark):
    events = table(spark, "machine_events", [dict(time=WINDOW_START + t, machine_id=1, event_type=t % 2, cpus=0.0) for t in (1, 2, 3)])
    for mode in ("intended", "literal"):
        row = machines.power_lost(events, mode).first()
        assert (row.total_cpu, row.lost_cpu, row.power_lost_pct) == (0.0, None, None)


def test_store_keeps_nulls_sorts_keys_and_replaces_lists(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path / "store"))
    jobs = table(spark, "job_events", [dict(time=1, job_id=1, event_type=0), dict(time=1, job_id=2, event_type=0, scheduling_class=2)])
    tasks = table(spark, "task_events", [dict(time=1, job_id=1, task_index=0, event_type=0, priority=0, scheduling_class=1)])
    for _ in range(2):
        store_lists("entity", ["scheduling_class"])(store, "classes", scheduling.class_distribution(jobs, tasks))
    stored = [json.loads(r.value_json) for r in store.get("classes").collect()]
    assert len(stored) == 1 and [e["scheduling_class"] for e in stored[0]["by_entity"]["job"]] == [None, 2]
    rows = spark.createDataFrame([(k, 1.0, None) for k in ("mem", "disk", "cpu")], "resource string, x double, y double")
    store_parallel_lists("resource", "x", ["y"])(store, "lists", rows.repartition(3))
    text = store.get("lists").first().value_json
    assert text.index('"cpu"') < text.index('"disk"') < text.index('"mem"') and "null" in text
    # A folder without its success mark is an unfinished call.
    store.append("entries", spark.range(3))
    folder = next((tmp_path / "store" / "entries" / "list").iterdir())
    assert store.get("entries").count() == 3
    (folder / "_SUCCESS").rename(folder / "_unfinished")
    assert store.get("entries").count() == 0 and store.read().select("key").distinct().count() == 2


def stream_plan(writer):
    """The physical plan of a stream's last micro-batch."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query._jsq.explainInternal(False)


def test_streamed_recovery_runs_no_python_per_task(spark, tmp_path):
    table(spark, "task_events", [dict(time=WINDOW_START + i, event_type=(FAIL, SCHEDULE)[i % 2], machine_id=i, job_id=i // 4,
                                      task_index=0, priority=0) for i in range(400)]).write.parquet(str(tmp_path / "landing"))
    events = S.read_arriving(spark, str(tmp_path / "landing"), "task_events")
    plan = stream_plan(S.stream_failure_recovery(events, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    assert "StateStoreSave" in plan and "Pandas" not in plan
    found = S.failure_recovery_table(spark, str(tmp_path / "out")).first()
    assert (found.n, found.n_changed, found.min_us, found.max_us) == (200, 200, 1, 1)


def test_raw_line_is_split_once(spark):
    # Lines made up for the test; one number is corrupted on purpose.
    lines = spark.createDataFrame([("1, 7 ,0,p,0.5,0.5",), ("n/a,7,0,p,0.5,",), ("",)], "value string")
    rows = parse_lines(lines, TABLES["machine_events"])
    bad = rows.filter(F.col("time").isNull() | F.col("machine_id").isNull() | F.col("event_type").isNull())
    assert bad._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
    assert sorted(r["_raw"] for r in bad.collect()) == ["", "n/a,7,0,p,0.5,"]
    assert [tuple(r) for r in rows.filter("time = 1").collect()] == [("1, 7 ,0,p,0.5,0.5", 1, 7, 0, "p", 0.5, 0.5)]


def test_usage_windows_hold_no_state_between_batches(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / d) for d in ("landing", "out", "checkpoint"))
    usage = [dict(start_time=WINDOW_START + i, end_time=WINDOW_START + 9, job_id=1, task_index=0, machine_id=i % 2, cpu_rate=0.5)
             for i in range(4)]
    for rows in (usage, usage[:1]):
        table(spark, "task_usage", rows).write.mode("append").parquet(landing)
        plan = stream_plan(S.stream_usage_windows(S.read_arriving(spark, landing, "task_usage"), out, checkpoint))
        assert "StateStore" not in plan
    # A batch written again after a failure doesn't count twice.
    again = spark.read.parquet(f"{out}/batch_id=1")
    again.drop("attempt").write.parquet(f"{out}/batch_id=1/attempt=again")
    assert [tuple(r) for r in S.usage_windows_table(spark, out).collect()] == [(0, 5, 2.5, None, 2)]


def test_utilization_quantiles_group_no_single_intervals(spark):
    events = table(spark, "machine_events", [dict(time=0, machine_id=1, event_type=0, cpus=1.0)])
    usage = table(spark, "task_usage", [dict(start_time=a, end_time=b, job_id=1, task_index=0, machine_id=1, cpu_rate=v)
                                        for a, b, v in ((0, 3, 0.25), (3, 5, 0.5), (5, 7, 0.25), (7, 10, 0.75))])
    found = load.machine_utilization_quantiles(events, usage)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan.splitlines() if "Aggregate [" in x and "utilization" in x.split("]")[0]]
    assert [tuple(r) for r in found.collect()] == [("cpu", 1, 10, 0.25, 0.75)]
