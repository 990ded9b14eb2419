"""Structured Streaming jobs over trace rows arriving as files."""

from tracelens.streaming.jobs import (
    read_arriving, stream_hourly_evictions, hourly_evictions_table, stream_usage_windows,
    usage_windows_table, stream_machine_state, machine_state_table, stream_class_distribution,
    class_distribution_table, stream_failure_recovery, failure_recovery_table,
    stream_usage_dedup, usage_dedup_table,
)
from tracelens.streaming.state import current_state, run_until_caught_up, upsert_writer

__all__ = [
    "read_arriving", "stream_hourly_evictions", "hourly_evictions_table", "stream_usage_windows",
    "usage_windows_table", "stream_machine_state", "machine_state_table",
    "stream_class_distribution", "class_distribution_table", "stream_failure_recovery",
    "failure_recovery_table", "stream_usage_dedup", "usage_dedup_table",
    "current_state", "run_until_caught_up", "upsert_writer",
]
