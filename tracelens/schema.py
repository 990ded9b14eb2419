"""Declared schemas, event codes and resource mappings of the trace.

Times are microsecond offsets stored as ``bigint``.  The observation window
starts at ``WINDOW_START``; time 0 means "before the window" and the largest
64-bit value means "after the window".
"""

from __future__ import annotations

from pyspark.sql import types as T

# Trace time constants (microseconds).
WINDOW_START = 600_000_000
WINDOW_END = 2_506_200_000_000
AFTER_WINDOW = 9_223_372_036_854_775_807
US_PER_SECOND = 1_000_000
US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000
USAGE_STEP_US = 300_000_000

# Machine event codes.
MACHINE_ADD = 0
MACHINE_REMOVE = 1
MACHINE_UPDATE = 2

# Job and task event codes.
SUBMIT = 0
SCHEDULE = 1
EVICT = 2
FAIL = 3
FINISH = 4
KILL = 5
LOST = 6
UPDATE_PENDING = 7
UPDATE_RUNNING = 8

# Placement constraint comparison operators.
OP_EQUAL = 0
OP_NOT_EQUAL = 1
OP_LESS_THAN = 2
OP_GREATER_THAN = 3


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, D, S = T.LongType(), T.DoubleType(), T.StringType()

MACHINE_EVENTS = _struct([
    ("time", L), ("machine_id", L), ("event_type", L), ("platform_id", S),
    ("cpus", D), ("memory", D),
])

MACHINE_ATTRIBUTES = _struct([
    ("time", L), ("machine_id", L), ("attribute_name", S),
    ("attribute_value", S), ("attribute_deleted", L),
])

JOB_EVENTS = _struct([
    ("time", L), ("missing_info", L), ("job_id", L), ("event_type", L),
    ("user", S), ("scheduling_class", L), ("job_name", S),
    ("logical_job_name", S),
])

TASK_EVENTS = _struct([
    ("time", L), ("missing_info", L), ("job_id", L), ("task_index", L),
    ("machine_id", L), ("event_type", L), ("user", S),
    ("scheduling_class", L), ("priority", L), ("cpu_request", D),
    ("memory_request", D), ("disk_space_request", D),
    ("different_machines_restriction", L),
])

TASK_CONSTRAINTS = _struct([
    ("time", L), ("job_id", L), ("task_index", L), ("comparison_operator", L),
    ("attribute_name", S), ("attribute_value", S),
])

TASK_USAGE = _struct([
    ("start_time", L), ("end_time", L), ("job_id", L), ("task_index", L),
    ("machine_id", L), ("cpu_rate", D), ("canonical_memory_usage", D),
    ("assigned_memory_usage", D), ("unmapped_page_cache", D),
    ("total_page_cache", D), ("maximum_memory_usage", D),
    ("disk_io_time", D), ("local_disk_space_usage", D),
    ("maximum_cpu_rate", D), ("maximum_disk_io_time", D),
    ("cycles_per_instruction", D), ("memory_accesses_per_instruction", D),
    ("sample_portion", D), ("aggregation_type", L), ("sampled_cpu_usage", D),
])

TABLES: dict[str, T.StructType] = {
    "machine_events": MACHINE_EVENTS,
    "machine_attributes": MACHINE_ATTRIBUTES,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_constraints": TASK_CONSTRAINTS,
    "task_usage": TASK_USAGE,
}

# Columns every row of a table must carry; rows missing one are invalid.
MANDATORY: dict[str, tuple[str, ...]] = {
    "machine_events": ("time", "machine_id", "event_type"),
    "machine_attributes": ("time", "machine_id", "attribute_name", "attribute_deleted"),
    "job_events": ("time", "job_id", "event_type"),
    "task_events": ("time", "job_id", "task_index", "event_type", "priority"),
    "task_constraints": ("time", "job_id", "task_index", "comparison_operator", "attribute_name"),
    "task_usage": ("start_time", "end_time", "job_id", "task_index", "machine_id"),
}

# Resource name -> (request column in task_events, usage column in task_usage).
REQUEST_USAGE: dict[str, tuple[str, str]] = {
    "cpu": ("cpu_request", "cpu_rate"),
    "mem": ("memory_request", "canonical_memory_usage"),
    "disk": ("disk_space_request", "local_disk_space_usage"),
}

# Resource name -> (capacity column in machine_events, usage column in task_usage).
CAPACITY_USAGE: dict[str, tuple[str, str]] = {
    "cpu": ("cpus", "cpu_rate"),
    "mem": ("memory", "canonical_memory_usage"),
}

TASK_KEY = ("job_id", "task_index")
