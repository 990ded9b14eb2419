"""Reusable relational operators built from DataFrame expressions."""

from tracelens.operators.temporal import (
    state_segments, sweep_timeline, with_next, latest_before, greatest_near,
    grid_averages, keyed_running_sum, global_running_sum, global_next, to_fixed_point, from_fixed_point,
)

__all__ = [
    "state_segments", "sweep_timeline", "with_next", "latest_before", "greatest_near",
    "grid_averages", "keyed_running_sum", "global_running_sum", "global_next", "to_fixed_point", "from_fixed_point",
]
