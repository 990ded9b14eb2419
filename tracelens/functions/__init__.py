"""Scalar Column helpers used across the analyses."""

from tracelens.functions.rounding import round_half_even_exact, round_half_up
from tracelens.functions.columns import (
    exact_mean, exact_mean_sql, ratio, pct, trace_day, trace_hour, trace_bucket,
    machine_id_text,
)

__all__ = [
    "round_half_even_exact", "round_half_up", "exact_mean", "exact_mean_sql", "ratio", "pct",
    "trace_day", "trace_hour", "trace_bucket",
    "machine_id_text",
]
