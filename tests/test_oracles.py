"""Every analysis that has a SQL statement of its result is compared with
DuckDB running that statement over the same Parquet tables."""

import importlib

import pytest

from helpers import assert_same_rows, data_dir, duck_query

MODULES = ["machines", "scheduling", "recovery", "resources", "load", "runs", "allocation", "consistency", "placement",
           "recommendations", "causes", "interference", "regressions"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tracelens.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(mod, name + "_job"):
                    out.append((m, name))
    return sorted(out)


CASES = _cases()


def test_every_module_has_cases():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_duckdb(spark, folder, module, name):
    path = data_dir(folder)
    mod = importlib.import_module(f"tracelens.plans.{module}")
    got = getattr(mod, name + "_job")(spark, path)
    want = duck_query(path, getattr(mod, name.upper() + "_SQL"))
    assert_same_rows(got, want)
