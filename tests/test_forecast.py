"""The load forecast on held-out days of a trace, and on a made-up rhythm."""

import math

import pytest

from helpers import data_dir
from tracelens.plans import forecast
from tracelens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_repeating_the_day_before(spark, folder):
    rows = forecast.cluster_load_forecast(read_table(spark, data_dir(folder), "task_usage")).collect()
    assert sorted((r.resource, r.hour) for r in rows) == [(r, h) for r in ("cpu", "mem") for h in range(696, 720)]
    for row in rows:
        assert row.forecast >= 0 and row.held_out_error < row.day_before_error


def test_a_daily_rhythm_is_followed(spark):
    load = lambda hour: 10 + 4 * math.sin(2 * math.pi * hour / 24)
    rows = spark.createDataFrame([("cpu", h, load(h) if h < 240 else None) for h in range(264)], "resource string, hour long, used double")
    found = {r.hour: r.forecast for r in forecast.day_ahead(rows).collect()}
    assert found[0] is None
    assert all(found[h] == pytest.approx(load(h), abs=0.2) for h in range(240, 264))


def test_without_usage_nothing_is_expected(spark):
    rows = forecast.cluster_load_forecast(read_table(spark, data_dir("sf0.001"), "task_usage").limit(0)).collect()
    assert len(rows) == 48 and {r.forecast for r in rows} == {0.0}
