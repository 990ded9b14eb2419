"""Machine analyses: capacity, availability and machine state.

Machine tables grow with the fleet, not with the workload, but every step
here is still keyed by machine so nothing is funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import pct, trace_day
from tracelens.operators import global_next, global_running_sum, state_segments
from tracelens.plans.jobs import store_histogram, store_scalar, stored
from tracelens.schema import (
    MACHINE_ADD, MACHINE_REMOVE, MACHINE_UPDATE, US_PER_DAY, WINDOW_START,
)
from tracelens.sources.tables import read_table

# ---------------------------------------------------------------------------
# Capacity histograms
# ---------------------------------------------------------------------------


def _first_values(me: DataFrame, cols: list[str]) -> DataFrame:
    """Per machine, the ``cols`` of its earliest row with all of them non-null,
    ordering by ``(time, event_type, *cols)``."""
    kept = me.filter(F.lit(True) if not cols else
                     F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    first = F.min(F.struct("time", "event_type", *cols)).alias("f")
    return kept.groupBy("machine_id").agg(first).select("machine_id", *[F.col(f"f.{c}").alias(c) for c in cols])


def cpu_distribution(machine_events: DataFrame) -> DataFrame:
    """Machines per CPU capacity: each machine counts once, with the CPU
    value of its earliest row that has one (any event type)."""
    return (_first_values(machine_events, ["cpus"])
            .groupBy("cpus").agg(F.count("*").alias("n_machines")))


def memory_distribution(machine_events: DataFrame) -> DataFrame:
    """Machines per memory capacity, like :func:`cpu_distribution`."""
    return (_first_values(machine_events, ["memory"])
            .groupBy("memory").agg(F.count("*").alias("n_machines")))


def capacity_matrix(machine_events: DataFrame) -> DataFrame:
    """Machines per (CPU, memory) pair of their earliest row carrying both."""
    return (_first_values(machine_events, ["cpus", "memory"])
            .groupBy("cpus", "memory").agg(F.count("*").alias("n_machines")))


CPU_DISTRIBUTION_SQL = """
WITH r AS (
  SELECT machine_id, cpus,
         row_number() OVER (PARTITION BY machine_id ORDER BY time, event_type, cpus) AS rn
  FROM machine_events WHERE cpus IS NOT NULL)
SELECT cpus, count(*)::BIGINT AS n_machines FROM r WHERE rn = 1 GROUP BY cpus
"""

MEMORY_DISTRIBUTION_SQL = """
WITH r AS (
  SELECT machine_id, memory,
         row_number() OVER (PARTITION BY machine_id ORDER BY time, event_type, memory) AS rn
  FROM machine_events WHERE memory IS NOT NULL)
SELECT memory, count(*)::BIGINT AS n_machines FROM r WHERE rn = 1 GROUP BY memory
"""

CAPACITY_MATRIX_SQL = """
WITH r AS (
  SELECT machine_id, cpus, memory,
         row_number() OVER (PARTITION BY machine_id ORDER BY time, event_type, cpus, memory) AS rn
  FROM machine_events WHERE cpus IS NOT NULL AND memory IS NOT NULL)
SELECT cpus, memory, count(*)::BIGINT AS n_machines FROM r WHERE rn = 1 GROUP BY cpus, memory
"""

# ---------------------------------------------------------------------------
# Availability segments and power lost
# ---------------------------------------------------------------------------

INTENDED = "intended"
LITERAL = "literal"


def _capacity_rows(machine_events: DataFrame, capacity: str = "cpus") -> DataFrame:
    return (machine_events
            .select("machine_id", "time", "event_type", F.col(capacity).alias("cpus"))
            .filter(F.col("time").isNotNull() & F.col("event_type").isNotNull()
                    & F.col("cpus").isNotNull()))


def trace_horizon(rows: DataFrame, mode: str = INTENDED) -> Column:
    """The time the last state of every machine runs to, as a scalar Column.

    ``intended``: the greatest time among the rows.  ``literal``: the second
    row's time of the machine whose first ``(time, event_type, cpus)`` row is
    greatest (ties to the lowest machine id); null when that machine has a
    single row.
    """
    if mode == INTENDED:
        return rows.select(F.max("time")).scalar()
    if mode != LITERAL:
        raise ValueError(f"unknown mode {mode!r}")
    w = Window.partitionBy("machine_id").orderBy("time", "event_type", "cpus")
    ranked = rows.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 2)
    per_machine = ranked.groupBy("machine_id").agg(
        F.max(F.when(F.col("rn") == 1, F.struct("time", "event_type", "cpus"))).alias("first"),
        F.max(F.when(F.col("rn") == 2, F.col("time"))).alias("second_time"))
    pick = F.max_by("second_time", F.struct("first", (-F.col("machine_id")).alias("tie")))
    return per_machine.select(pick).scalar()


def availability_segments(machine_events: DataFrame, mode: str = INTENDED,
                          horizon: Column | None = None) -> DataFrame:
    """Up and down time per machine and constant-CPU segment.

    A machine is on from the window start with its first row's CPUs; ADD
    and REMOVE switch it on and off, UPDATE starts a new segment with the
    new CPUs.  Its last state runs to the horizon (see :func:`trace_horizon`;
    pass ``horizon`` to fix it explicitly).
    """
    rows = _capacity_rows(machine_events)
    h = horizon if horizon is not None else trace_horizon(rows, mode)
    return state_segments(rows, key="machine_id", time="time", kind="event_type",
                          value="cpus", horizon=h, start=WINDOW_START,
                          on_code=MACHINE_ADD, off_code=MACHINE_REMOVE,
                          update_code=MACHINE_UPDATE)


def power_lost(machine_events: DataFrame, mode: str = INTENDED) -> DataFrame:
    """Capacity-weighted share of compute lost while machines were off.

    ``100 * sum(cpus * off / (on + off)) / sum(cpus)`` over segments; each
    segment weighs its CPUs, not its length.
    """
    segs = availability_segments(machine_events, mode)
    share = F.col("cpus") * F.col("time_off").cast("double") / (
        F.col("time_on") + F.col("time_off")).cast("double")
    agg = segs.agg(F.sum("cpus").alias("total_cpu"), F.sum(share).alias("lost_cpu"))
    return agg.select("total_cpu", F.when(F.col("total_cpu") != 0, F.col("lost_cpu")).alias("lost_cpu"),
                      pct(F.col("lost_cpu"), F.col("total_cpu")).alias("power_lost_pct"))


def power_lost_by_capacity(machine_events: DataFrame) -> DataFrame:
    """Power lost per segment CPU value, with summed up and down time."""
    segs = availability_segments(machine_events, INTENDED)
    share = F.col("cpus") * F.col("time_off").cast("double") / (
        F.col("time_on") + F.col("time_off")).cast("double")
    return (segs.groupBy("cpus")
            .agg(F.count("*").alias("n_segments"), F.sum(share).alias("_lost"),
                 F.sum("cpus").alias("_tot"), F.sum("time_on").alias("up_us"),
                 F.sum("time_off").alias("down_us"))
            .select("cpus", "n_segments", pct("_lost", "_tot").alias("lost_pct"),
                    "up_us", "down_us"))


def machine_downtime(machine_events: DataFrame) -> DataFrame:
    """Per machine: up and down time, share down and number of removals."""
    segs = availability_segments(machine_events, INTENDED)
    per = segs.groupBy("machine_id").agg(F.sum("time_on").alias("up_us"),
                                         F.sum("time_off").alias("down_us"))
    removals = (machine_events
                .filter((F.col("event_type") == MACHINE_REMOVE) & (F.col("time") >= WINDOW_START))
                .groupBy("machine_id").agg(F.count_distinct("time").alias("n_removals")))
    return (per.join(removals, "machine_id", "left")
            .select("machine_id", "up_us", "down_us",
                    pct("down_us", F.col("up_us") + F.col("down_us")).alias("down_pct"),
                    F.coalesce("n_removals", F.lit(0)).cast("long").alias("n_removals")))


POWER_LOST_SQL_TEMPLATE = """
WITH r AS (
  SELECT machine_id, time, event_type, cpus,
         row_number() OVER (PARTITION BY machine_id ORDER BY time, event_type, cpus) AS rn
  FROM machine_events
  WHERE time IS NOT NULL AND event_type IS NOT NULL AND cpus IS NOT NULL),
h AS ({horizon}),
m AS (
  SELECT r.*,
    first_value(cpus) OVER (PARTITION BY machine_id ORDER BY rn) AS first_cpus,
    coalesce(last_value(CASE WHEN time < 600000000 THEN (CASE WHEN event_type = 1 THEN 0 ELSE 1 END)
                              WHEN event_type = 0 THEN 1 WHEN event_type = 1 THEN 0 END IGNORE NULLS)
             OVER (PARTITION BY machine_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS st,
    sum(CASE WHEN time >= 600000000 AND event_type = 2 THEN 1 ELSE 0 END)
        OVER (PARTITION BY machine_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg,
    lead(time) OVER (PARTITION BY machine_id ORDER BY rn) AS nxt,
    lag(time) OVER (PARTITION BY machine_id ORDER BY rn) AS prv
  FROM r),
m2 AS (
  SELECT m.*,
    coalesce(lag(st) OVER (PARTITION BY machine_id ORDER BY rn), 1) AS prev_st,
    coalesce(last_value(CASE WHEN time >= 600000000 AND event_type = 2 THEN cpus END IGNORE NULLS)
             OVER (PARTITION BY machine_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_cpus) AS seg_cpus
  FROM m),
spans AS (
  SELECT machine_id, 0 AS seg, first_cpus AS cpus, prev_st AS st, time - 600000000 AS d
  FROM m2 WHERE time >= 600000000 AND (prv IS NULL OR prv < 600000000)
  UNION ALL
  SELECT machine_id, 0, first_cpus, st, (SELECT h FROM h) - 600000000
  FROM m2 WHERE time < 600000000 AND nxt IS NULL
  UNION ALL
  SELECT machine_id, seg, seg_cpus, st, coalesce(nxt, (SELECT h FROM h)) - time
  FROM m2 WHERE time >= 600000000),
segs AS (
  SELECT machine_id, seg, max(cpus) AS cpus,
         sum(CASE WHEN st = 1 THEN d ELSE 0 END)::BIGINT AS time_on,
         sum(CASE WHEN st = 0 THEN d ELSE 0 END)::BIGINT AS time_off
  FROM spans WHERE (SELECT h FROM h) IS NOT NULL GROUP BY machine_id, seg
  HAVING sum(d) <> 0),
numbered AS (
  SELECT machine_id, (row_number() OVER (PARTITION BY machine_id ORDER BY seg) - 1)::BIGINT AS segment,
         cpus, time_on, time_off FROM segs)
"""

_INTENDED_H = "SELECT max(time) AS h FROM r"
_LITERAL_H = """
  SELECT arg_max(second_time, first_key) AS h FROM (
    SELECT machine_id,
           max(CASE WHEN rn = 2 THEN time END) AS second_time,
           max(CASE WHEN rn = 1 THEN (time, event_type, cpus, -machine_id) END) AS first_key
    FROM r GROUP BY machine_id)"""

AVAILABILITY_SEGMENTS_SQL = POWER_LOST_SQL_TEMPLATE.format(horizon=_INTENDED_H) + \
    "SELECT * FROM numbered"
AVAILABILITY_SEGMENTS_LITERAL_SQL = POWER_LOST_SQL_TEMPLATE.format(horizon=_LITERAL_H) + \
    "SELECT * FROM numbered"
_POWER_LOST_TAIL = """
SELECT sum(cpus) AS total_cpu,
       sum(cpus * time_off::DOUBLE / (time_on + time_off)) AS lost_cpu,
       100 * sum(cpus * time_off::DOUBLE / (time_on + time_off)) / nullif(sum(cpus), 0) AS power_lost_pct
FROM numbered"""
POWER_LOST_SQL = POWER_LOST_SQL_TEMPLATE.format(horizon=_INTENDED_H) + _POWER_LOST_TAIL
POWER_LOST_LITERAL_SQL = POWER_LOST_SQL_TEMPLATE.format(horizon=_LITERAL_H) + _POWER_LOST_TAIL
POWER_LOST_BY_CAPACITY_SQL = POWER_LOST_SQL_TEMPLATE.format(horizon=_INTENDED_H) + """
SELECT cpus, count(*)::BIGINT AS n_segments,
       100 * sum(cpus * time_off::DOUBLE / (time_on + time_off)) / nullif(sum(cpus), 0) AS lost_pct,
       sum(time_on)::BIGINT AS up_us, sum(time_off)::BIGINT AS down_us
FROM numbered GROUP BY cpus"""
MACHINE_DOWNTIME_SQL = POWER_LOST_SQL_TEMPLATE.format(horizon=_INTENDED_H) + """
, per AS (SELECT machine_id, sum(time_on)::BIGINT AS up_us, sum(time_off)::BIGINT AS down_us
          FROM numbered GROUP BY machine_id)
SELECT per.machine_id, up_us, down_us, 100.0 * down_us / nullif(up_us + down_us, 0) AS down_pct,
       coalesce((SELECT count(DISTINCT time) FROM machine_events e
                 WHERE e.machine_id = per.machine_id AND e.event_type = 1 AND e.time >= 600000000), 0)::BIGINT
         AS n_removals
FROM per"""

# ---------------------------------------------------------------------------
# Cluster capacity over time and daily churn
# ---------------------------------------------------------------------------


def capacity_changes(machine_events: DataFrame, capacity: str = "cpus") -> DataFrame:
    """Changes of the online capacity (``dc``) and machine count (``dn``), one row
    per machine and time ``t``.

    Machine states follow :func:`availability_segments`.  Each machine's
    contribution (its capacity and 1 while on, 0 while off) is taken after the
    last of its rows at each time and turned into differences.
    """
    rows = _capacity_rows(machine_events, capacity)
    t0 = F.lit(WINDOW_START)
    w = Window.partitionBy("machine_id").orderBy("time", "event_type", "cpus")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pre = F.col("time") < t0
    marker = (F.when(pre, F.when(F.col("event_type") == MACHINE_REMOVE, 0).otherwise(1))
              .when(F.col("event_type") == MACHINE_ADD, 1)
              .when(F.col("event_type") == MACHINE_REMOVE, 0))
    is_update = ~pre & (F.col("event_type") == MACHINE_UPDATE)
    eff_t = F.greatest(F.col("time"), t0)
    st = (rows
          .withColumn("on", F.coalesce(F.last(marker, ignorenulls=True).over(upto), F.lit(1)))
          .withColumn("first_cap", F.first("cpus").over(upto))
          .withColumn("cap", F.coalesce(F.last(F.when(is_update, F.col("cpus")), ignorenulls=True).over(upto),
                                        F.col("first_cap")))
          .withColumn("t", eff_t)
          .withColumn("next_t", F.lead(eff_t).over(w))
          .withColumn("prev_t", F.lag(eff_t).over(w)))
    # A machine whose first row comes after the window start is on from the
    # start with the capacity of that first row.
    opening = (st.filter(F.col("prev_t").isNull() & (F.col("t") > t0))
               .select("machine_id", t0.alias("t"), F.lit(1).alias("on"), F.col("first_cap").alias("cap")))
    # Rows at one time take effect together: the last one decides.
    settled = (st.filter(F.col("next_t").isNull() | (F.col("next_t") != F.col("t")))
               .select("machine_id", "t", "on", "cap")
               .unionByName(opening))
    wm = Window.partitionBy("machine_id").orderBy("t")
    # Decimals add up exactly: capacity that comes and goes leaves no residue.
    c = (F.col("on") * F.col("cap")).cast("decimal(28,18)")
    return settled.select(
        "t",
        (c - F.coalesce(F.lag(c).over(wm), F.lit(0))).alias("dc"),
        (F.col("on") - F.coalesce(F.lag("on").over(wm), F.lit(0))).alias("dn"))


def cluster_capacity_timeline(machine_events: DataFrame) -> DataFrame:
    """Online CPU capacity and machine count as a step function of time.

    The machines' changes are summed per time and accumulated with a bucketed
    prefix sum.  A time is a step boundary when its change is non-zero, so
    adjacent steps always differ; the window start always opens the first step.
    """
    h = trace_horizon(_capacity_rows(machine_events), INTENDED)
    deltas = (capacity_changes(machine_events).filter(F.col("t") < h)
              .groupBy("t").agg(F.sum("dc").alias("dc"), F.sum("dn").alias("dn"))
              .filter((F.col("t") == WINDOW_START) | (F.col("dc") != 0) | (F.col("dn") != 0)))
    run = global_running_sum(deltas, order="t", values=["dc", "dn"], bucket_width=US_PER_DAY)
    nxt = global_next(run, order="t", bucket_width=US_PER_DAY)
    return nxt.select(F.col("t").alias("start_time"),
                      F.coalesce(F.col("next_t"), h).alias("end_time"),
                      F.col("dc_cum").cast("double").alias("online_cpus"),
                      F.col("dn_cum").cast("long").alias("n_on"))


def machine_churn_daily(machine_events: DataFrame) -> DataFrame:
    """Machine events and distinct machines per day and event type."""
    return (machine_events.filter(F.col("time") >= WINDOW_START)
            .groupBy(trace_day("time").alias("day"), "event_type")
            .agg(F.count("*").alias("n_events"),
                 F.count_distinct("machine_id").alias("n_machines")))


MACHINE_CHURN_DAILY_SQL = """
SELECT ((time - 600000000) // 86400000000)::BIGINT AS day, event_type,
       count(*)::BIGINT AS n_events, count(DISTINCT machine_id)::BIGINT AS n_machines
FROM machine_events WHERE time >= 600000000 GROUP BY 1, 2
"""

# ---------------------------------------------------------------------------
# Machine state as of a time, platforms, attributes
# ---------------------------------------------------------------------------


def machine_state_asof(machine_events: DataFrame, at: int | Column | None = None) -> DataFrame:
    """Each machine's state as of time ``at`` (default: the last event time).

    Every column is an order-independent aggregate (the greatest
    ``(time, event_type, value)`` struct), so the same expressions also serve
    the streaming state table.
    """
    t = machine_events.select(F.max("time")).scalar() if at is None else (
        at if isinstance(at, Column) else F.lit(at))
    return machine_state_aggregate(machine_events.filter(F.col("time") <= t))


def machine_state_columns() -> list[Column]:
    def last_non_null(c: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct("time", "event_type", c))).getField(c).alias(c)

    switch = F.max(F.when(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE),
                          F.struct("time", "event_type")))
    return [
        F.coalesce(switch.getField("event_type") != MACHINE_REMOVE, F.lit(True)).alias("is_on"),
        last_non_null("cpus"), last_non_null("memory"), last_non_null("platform_id"),
        F.max("time").alias("last_time"),
    ]


def machine_state_aggregate(machine_events: DataFrame) -> DataFrame:
    return machine_events.groupBy("machine_id").agg(*machine_state_columns())


MACHINE_STATE_ASOF_SQL = """
WITH r AS (SELECT * FROM machine_events WHERE time <= (SELECT max(time) FROM machine_events))
SELECT machine_id,
  coalesce((SELECT e.event_type FROM r e WHERE e.machine_id = m.machine_id AND e.event_type IN (0, 1)
            ORDER BY e.time DESC, e.event_type DESC LIMIT 1) <> 1, true) AS is_on,
  (SELECT e.cpus FROM r e WHERE e.machine_id = m.machine_id AND e.cpus IS NOT NULL
   ORDER BY e.time DESC, e.event_type DESC, e.cpus DESC LIMIT 1) AS cpus,
  (SELECT e.memory FROM r e WHERE e.machine_id = m.machine_id AND e.memory IS NOT NULL
   ORDER BY e.time DESC, e.event_type DESC, e.memory DESC LIMIT 1) AS memory,
  (SELECT e.platform_id FROM r e WHERE e.machine_id = m.machine_id AND e.platform_id IS NOT NULL
   ORDER BY e.time DESC, e.event_type DESC, e.platform_id DESC LIMIT 1) AS platform_id,
  max(time) AS last_time
FROM r m GROUP BY machine_id
"""


def machine_platforms(machine_events: DataFrame) -> DataFrame:
    """Per machine: platform of its earliest row naming one, by (time, event_type)."""
    return (machine_events.groupBy("machine_id")
            .agg(F.min(F.when(F.col("platform_id").isNotNull(),
                              F.struct("time", "event_type", "platform_id"))).alias("p"))
            .select("machine_id", F.col("p.platform_id").alias("platform_id")))


def platform_capacity(machine_events: DataFrame) -> DataFrame:
    """Machines and total CPU and memory capacity per hardware platform."""
    def first_non_null(c: str) -> Column:
        return F.min(F.when(F.col(c).isNotNull(), F.struct("time", "event_type", c))).getField(c).alias(c)

    per = machine_events.groupBy("machine_id").agg(
        first_non_null("platform_id"), first_non_null("cpus"), first_non_null("memory"))
    return per.groupBy("platform_id").agg(F.count("*").alias("n_machines"),
                                          F.sum("cpus").alias("total_cpus"),
                                          F.sum("memory").alias("total_memory"))


PLATFORM_CAPACITY_SQL = """
WITH m AS (
  SELECT machine_id,
    arg_min(platform_id, (time, event_type, platform_id)) FILTER (WHERE platform_id IS NOT NULL) AS platform_id,
    arg_min(cpus, (time, event_type, cpus)) FILTER (WHERE cpus IS NOT NULL) AS cpus,
    arg_min(memory, (time, event_type, memory)) FILTER (WHERE memory IS NOT NULL) AS memory
  FROM machine_events GROUP BY machine_id)
SELECT platform_id, count(*)::BIGINT AS n_machines, sum(cpus) AS total_cpus, sum(memory) AS total_memory
FROM m GROUP BY platform_id
"""


def machine_attribute_snapshot(machine_attributes: DataFrame, at: int | Column | None = None) -> DataFrame:
    """Live attribute values of every machine as of time ``at``.

    The latest row per (machine, attribute) wins; at equal times a deletion
    wins, then the greatest value (null lowest).  Deleted pairs are absent.
    """
    t = machine_attributes.select(F.max("time")).scalar() if at is None else (
        at if isinstance(at, Column) else F.lit(at))
    win = F.max(F.struct("time", "attribute_deleted", "attribute_value")).alias("w")
    return (machine_attributes.filter(F.col("time") <= t)
            .groupBy("machine_id", "attribute_name").agg(win)
            .filter(F.col("w.attribute_deleted") != 1)
            .select("machine_id", "attribute_name", F.col("w.attribute_value").alias("attribute_value"),
                    F.col("w.time").alias("set_time")))


MACHINE_ATTRIBUTE_SNAPSHOT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id, attribute_name
      ORDER BY time DESC, attribute_deleted DESC, attribute_value DESC NULLS LAST) AS rn
  FROM machine_attributes WHERE time <= (SELECT max(time) FROM machine_attributes))
SELECT machine_id, attribute_name, attribute_value, time AS set_time
FROM r WHERE rn = 1 AND attribute_deleted <> 1
"""

# ---------------------------------------------------------------------------
# Jobs: read the tables of a trace folder, run, store
# ---------------------------------------------------------------------------


def cpu_distribution_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Histogram of machines per CPU capacity, stored as a record."""
    df = cpu_distribution(read_table(spark, trace_dir, "machine_events"))
    return stored(spark, "cpu_distribution", df, store_histogram("cpus", "n_machines"))


def power_lost_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Percentage of compute lost to downtime, stored as a record."""
    df = power_lost(read_table(spark, trace_dir, "machine_events"), INTENDED)
    return stored(spark, "power_lost", df, store_scalar("power_lost_pct"))


def power_lost_literal_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return power_lost(read_table(spark, trace_dir, "machine_events"), LITERAL)


def availability_segments_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return availability_segments(read_table(spark, trace_dir, "machine_events"), INTENDED)


def availability_segments_literal_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return availability_segments(read_table(spark, trace_dir, "machine_events"), LITERAL)


def memory_distribution_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return memory_distribution(read_table(spark, trace_dir, "machine_events"))


def capacity_matrix_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return capacity_matrix(read_table(spark, trace_dir, "machine_events"))


def power_lost_by_capacity_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return power_lost_by_capacity(read_table(spark, trace_dir, "machine_events"))


def machine_downtime_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machine_downtime(read_table(spark, trace_dir, "machine_events"))


def cluster_capacity_timeline_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return cluster_capacity_timeline(read_table(spark, trace_dir, "machine_events"))


def machine_churn_daily_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machine_churn_daily(read_table(spark, trace_dir, "machine_events"))


def machine_state_asof_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machine_state_asof(read_table(spark, trace_dir, "machine_events"))


def platform_capacity_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return platform_capacity(read_table(spark, trace_dir, "machine_events"))


def machine_attribute_snapshot_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machine_attribute_snapshot(read_table(spark, trace_dir, "machine_attributes"))


