"""Physical-plan checks: no Cartesian products, no nested-loop joins and no
Python evaluation in the analyses, and filters reach the Parquet scan."""

import contextlib
import importlib
import io

import pytest

from helpers import data_dir
from test_oracles import CASES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", CASES)
def test_plan_has_no_pairwise_or_python_operators(spark, module, name):
    mod = importlib.import_module(f"tracelens.plans.{module}")
    text = plan_text(getattr(mod, name + "_job")(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plan contains {op}"


def test_eviction_filter_and_projection_reach_the_scan(spark):
    from tracelens.plans import scheduling
    from tracelens.sources.tables import read_table
    te = read_table(spark, data_dir("sf0.001"), "task_events")
    text = plan_text(scheduling.evictions_per_machine(te))
    assert "EqualTo(event_type,2)" in text
    assert "ReadSchema: struct<time:bigint,job_id:bigint,task_index:bigint,machine_id:bigint,event_type:bigint>" in text


def test_evictions_are_counted_in_the_sweep_of_usage(spark):
    from tracelens.plans import load
    text = plan_text(load.interval_evictions_job(spark, data_dir("sf0.001")))
    tree = text[:text.index("(1) ")]
    # Boundaries with evictions, their order per machine, and the capacities.
    assert tree.count("Exchange") - tree.count("BroadcastExchange") <= 4
    assert tree.count("Scan parquet") == 3
