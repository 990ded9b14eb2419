"""Scheduling analyses: classes, priorities, evictions, failures, job and
task life cycles.

Distinct counts are written as two-level aggregations: first group by the
entity key together with the reporting key, then count the groups.  The
first shuffle is spread over entity keys, so a job holding a third of all
rows still lands on many tasks, and partial aggregation shrinks every group
before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import ratio, round_half_even_exact
from tracelens.plans.jobs import store_histogram, store_pairs, store_lists, stored
from tracelens.schema import (
    AFTER_WINDOW, EVICT, FAIL, SCHEDULE, SUBMIT, TASK_KEY, US_PER_SECOND, WINDOW_START,
)
from tracelens.sources.tables import read_table

INTENDED = "intended"
LITERAL = "literal"

# ---------------------------------------------------------------------------
# Events and entities per scheduling class
# ---------------------------------------------------------------------------


def _events_and_entities(events: DataFrame, group: list[str], entity: list[str],
                         n_entities: str) -> DataFrame:
    per_entity = events.groupBy(*group, *entity).agg(F.count("*").alias("_n"))
    return per_entity.groupBy(*group).agg(F.sum("_n").cast("long").alias("n_events"),
                                          F.count("*").alias(n_entities))


def task_class_distribution(task_events: DataFrame) -> DataFrame:
    """Task events and distinct tasks per scheduling class (null its own class)."""
    return _events_and_entities(task_events, ["scheduling_class"], list(TASK_KEY), "n_tasks")


def job_class_distribution(job_events: DataFrame) -> DataFrame:
    """Job events and distinct jobs per scheduling class (null its own class)."""
    return _events_and_entities(job_events, ["scheduling_class"], ["job_id"], "n_jobs")


def class_distribution(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Both distributions in one table, tagged by entity ('job' or 'task')."""
    jobs = job_class_distribution(job_events).select(
        F.lit("job").alias("entity"), "scheduling_class", "n_events",
        F.col("n_jobs").alias("n_entities"))
    tasks = task_class_distribution(task_events).select(
        F.lit("task").alias("entity"), "scheduling_class", "n_events",
        F.col("n_tasks").alias("n_entities"))
    return jobs.unionByName(tasks)


CLASS_DISTRIBUTION_SQL = """
SELECT 'job' AS entity, scheduling_class, count(*)::BIGINT AS n_events,
       count(DISTINCT job_id)::BIGINT AS n_entities
FROM job_events GROUP BY scheduling_class
UNION ALL
SELECT 'task', scheduling_class, count(*)::BIGINT, count(DISTINCT (job_id, task_index))::BIGINT
FROM task_events GROUP BY scheduling_class
"""

# ---------------------------------------------------------------------------
# Probability that a task has an event of some type, per group
# ---------------------------------------------------------------------------


def _event_probability(task_events: DataFrame, group: str, event_type: int,
                       n_hit: str, rows_as_total: bool = False) -> DataFrame:
    """Per ``group``: tasks with at least one ``event_type`` row over tasks
    (or over event rows when ``rows_as_total``), rounded to 4 places."""
    per_task = (task_events.groupBy(group, *TASK_KEY)
                .agg(F.max((F.col("event_type") == event_type).cast("int")).alias("_hit"),
                     F.count("*").alias("_rows")))
    total = F.sum("_rows") if rows_as_total else F.count("*")
    agg = per_task.groupBy(group).agg(F.sum("_hit").cast("long").alias(n_hit),
                                      total.cast("long").alias("n_total"))
    return agg.select(group, n_hit, "n_total",
                      F.coalesce(round_half_even_exact(ratio(n_hit, "n_total"), 4),
                                 F.lit(0.0)).alias("probability"))


def eviction_probability(task_events: DataFrame, mode: str = INTENDED) -> DataFrame:
    """Probability that a task is evicted, per scheduling class.

    ``intended`` divides by distinct tasks in the class; ``literal`` by the
    class's event rows.
    """
    if mode not in (INTENDED, LITERAL):
        raise ValueError(f"unknown mode {mode!r}")
    return _event_probability(task_events, "scheduling_class", EVICT, "n_evicted",
                              rows_as_total=(mode == LITERAL))


def eviction_probability_by_priority(task_events: DataFrame) -> DataFrame:
    """Probability that a task is evicted, per priority."""
    return _event_probability(task_events, "priority", EVICT, "n_evicted")


def failure_probability(task_events: DataFrame) -> DataFrame:
    """Probability that a task fails at least once, per scheduling class."""
    return _event_probability(task_events, "scheduling_class", FAIL, "n_failed")


def _probability_sql(group: str, code: int, hit: str, total: str) -> str:
    return f"""
WITH t AS (
  SELECT {group}, job_id, task_index, max(CASE WHEN event_type = {code} THEN 1 ELSE 0 END) AS hit,
         count(*) AS n_rows
  FROM task_events GROUP BY {group}, job_id, task_index)
SELECT {group}, sum(hit)::BIGINT AS {hit}, {total}::BIGINT AS n_total,
       coalesce(printf('%.4f', sum(hit)::DOUBLE / {total})::DOUBLE, 0) AS probability
FROM t GROUP BY {group}
"""


EVICTION_PROBABILITY_SQL = _probability_sql("scheduling_class", EVICT, "n_evicted", "count(*)")
EVICTION_PROBABILITY_LITERAL_SQL = _probability_sql("scheduling_class", EVICT, "n_evicted", "sum(n_rows)")
EVICTION_PROBABILITY_BY_PRIORITY_SQL = _probability_sql("priority", EVICT, "n_evicted", "count(*)")
FAILURE_PROBABILITY_SQL = _probability_sql("scheduling_class", FAIL, "n_failed", "count(*)")

# ---------------------------------------------------------------------------
# Machines per job, tasks per job
# ---------------------------------------------------------------------------


def _machines_per_group(task_events: DataFrame, group: list[str]) -> DataFrame:
    """Histogram of distinct machines over SCHEDULE rows per ``group``.

    Groups with a single SCHEDULE row are left out; a null machine id counts
    as one more machine.  Rows are first reduced per (group, machine), so a
    job spread over many machines is spread over many tasks too.
    """
    sched = task_events.filter(F.col("event_type") == SCHEDULE)
    per_machine = sched.groupBy(*group, "machine_id").agg(F.count("*").alias("_rows"))
    per_group = (per_machine.groupBy(*group)
                 .agg(F.sum("_rows").alias("_rows"),
                      (F.count("machine_id")
                       + F.max(F.col("machine_id").isNull().cast("int"))).alias("n_machines"))
                 .filter(F.col("_rows") > 1))
    keys = [c for c in group if c != "job_id"]
    return per_group.groupBy(*keys, F.col("n_machines").cast("long").alias("n_machines")).agg(
        F.count("*").alias("n_jobs"))


def machines_per_job(task_events: DataFrame) -> DataFrame:
    """How many distinct machines a job's scheduled tasks ran on, as a histogram."""
    return _machines_per_group(task_events, ["job_id"])


def machines_per_job_by_class(task_events: DataFrame) -> DataFrame:
    """:func:`machines_per_job` separately per scheduling class."""
    return _machines_per_group(task_events, ["scheduling_class", "job_id"])


MACHINES_PER_JOB_SQL = """
WITH j AS (
  SELECT job_id, count(*) AS n_rows,
         count(DISTINCT machine_id) + max(CASE WHEN machine_id IS NULL THEN 1 ELSE 0 END) AS n_machines
  FROM task_events WHERE event_type = 1 GROUP BY job_id)
SELECT n_machines::BIGINT AS n_machines, count(*)::BIGINT AS n_jobs FROM j WHERE n_rows > 1 GROUP BY 1
"""

MACHINES_PER_JOB_BY_CLASS_SQL = """
WITH j AS (
  SELECT scheduling_class, job_id, count(*) AS n_rows,
         count(DISTINCT machine_id) + max(CASE WHEN machine_id IS NULL THEN 1 ELSE 0 END) AS n_machines
  FROM task_events WHERE event_type = 1 GROUP BY scheduling_class, job_id)
SELECT scheduling_class, n_machines::BIGINT AS n_machines, count(*)::BIGINT AS n_jobs
FROM j WHERE n_rows > 1 GROUP BY 1, 2
"""


def tasks_per_job(task_events: DataFrame) -> DataFrame:
    """Histogram of job sizes in distinct task indexes."""
    per_job = (task_events.select("job_id", "task_index").distinct()
               .groupBy("job_id").agg(F.count("*").alias("n_tasks")))
    return per_job.groupBy("n_tasks").agg(F.count("*").alias("n_jobs"))


TASKS_PER_JOB_SQL = """
SELECT n_tasks::BIGINT AS n_tasks, count(*)::BIGINT AS n_jobs
FROM (SELECT job_id, count(DISTINCT task_index) AS n_tasks FROM task_events GROUP BY job_id)
GROUP BY 1
"""


def class_priority_matrix(task_events: DataFrame) -> DataFrame:
    """Task events and distinct tasks per (scheduling class, priority)."""
    return _events_and_entities(task_events, ["scheduling_class", "priority"], list(TASK_KEY), "n_tasks")


CLASS_PRIORITY_MATRIX_SQL = """
SELECT scheduling_class, priority, count(*)::BIGINT AS n_events,
       count(DISTINCT (job_id, task_index))::BIGINT AS n_tasks
FROM task_events GROUP BY 1, 2
"""

# ---------------------------------------------------------------------------
# Final states, attempts
# ---------------------------------------------------------------------------


def _final_state(events: DataFrame, key: list[str], n_col: str) -> DataFrame:
    last = F.max(F.struct("time", "event_type", F.col("scheduling_class").isNotNull().alias("has"),
                          "scheduling_class")).alias("l")
    per = events.groupBy(*key).agg(last)
    return per.groupBy(F.col("l.scheduling_class").alias("scheduling_class"),
                       F.col("l.event_type").alias("final_event_type")).agg(F.count("*").alias(n_col))


def task_final_state(task_events: DataFrame) -> DataFrame:
    """Tasks by the event type and class of their last row, by (time, event_type)."""
    return _final_state(task_events, list(TASK_KEY), "n_tasks")


def job_final_state(job_events: DataFrame) -> DataFrame:
    """Jobs by the event type and class of their last row, by (time, event_type)."""
    return _final_state(job_events, ["job_id"], "n_jobs")


def _final_state_sql(table: str, key: str, n: str) -> str:
    return f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY {key}
      ORDER BY time DESC, event_type DESC, scheduling_class DESC NULLS LAST) AS rn
  FROM {table})
SELECT scheduling_class, event_type AS final_event_type, count(*)::BIGINT AS {n}
FROM r WHERE rn = 1 GROUP BY 1, 2
"""


TASK_FINAL_STATE_SQL = _final_state_sql("task_events", "job_id, task_index", "n_tasks")
JOB_FINAL_STATE_SQL = _final_state_sql("job_events", "job_id", "n_jobs")


def task_attempts(task_events: DataFrame) -> DataFrame:
    """Histogram of distinct SCHEDULE times per task, with failure and eviction totals."""
    per_time = task_events.select(*TASK_KEY, "event_type", "time").distinct()
    per_task = per_time.groupBy(*TASK_KEY).agg(
        F.sum((F.col("event_type") == SCHEDULE).cast("long")).alias("n_schedules"),
        F.sum((F.col("event_type") == FAIL).cast("long")).alias("n_failures"),
        F.sum((F.col("event_type") == EVICT).cast("long")).alias("n_evictions"))
    return per_task.groupBy("n_schedules").agg(
        F.count("*").alias("n_tasks"),
        F.sum("n_failures").cast("long").alias("total_failures"),
        F.sum("n_evictions").cast("long").alias("total_evictions"))


TASK_ATTEMPTS_SQL = """
WITH t AS (
  SELECT job_id, task_index,
    count(DISTINCT CASE WHEN event_type = 1 THEN time END) AS n_schedules,
    count(DISTINCT CASE WHEN event_type = 3 THEN time END) AS n_failures,
    count(DISTINCT CASE WHEN event_type = 2 THEN time END) AS n_evictions
  FROM task_events GROUP BY 1, 2)
SELECT n_schedules::BIGINT AS n_schedules, count(*)::BIGINT AS n_tasks,
       sum(n_failures)::BIGINT AS total_failures, sum(n_evictions)::BIGINT AS total_evictions
FROM t GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Delays: submission to scheduling, job run time
# ---------------------------------------------------------------------------


def _delay_stats(df: DataFrame, group: str, value: str, n_col: str) -> DataFrame:
    return df.groupBy(group).agg(
        F.count("*").alias(n_col), F.avg(value).alias("mean_us"),
        F.stddev_pop(value).alias("stddev_us"), F.min(value).alias("min_us"),
        F.max(value).alias("max_us"))


def scheduling_delay(task_events: DataFrame) -> DataFrame:
    """Time from a task's first SUBMIT to its first SCHEDULE after it, per class.

    Tasks submitted before the window are left out.  The class is that of
    the first SUBMIT row (greatest non-null among rows at that time).
    """
    w = Window.partitionBy(*TASK_KEY)
    is_submit = F.col("event_type") == SUBMIT
    rows = (task_events.filter(F.col("event_type").isin(SUBMIT, SCHEDULE))
            .withColumn("s", F.min(F.when(is_submit, F.col("time"))).over(w)))
    per = rows.groupBy(*TASK_KEY).agg(
        F.first("s").alias("s"),
        F.min(F.when((F.col("event_type") == SCHEDULE) & (F.col("time") >= F.col("s")),
                     F.col("time"))).alias("q"),
        F.max(F.when(is_submit & (F.col("time") == F.col("s")), F.col("scheduling_class")))
        .alias("scheduling_class"))
    delays = (per.filter(F.col("s").isNotNull() & F.col("q").isNotNull() & (F.col("s") >= WINDOW_START))
              .withColumn("delay", F.col("q") - F.col("s")))
    return _delay_stats(delays, "scheduling_class", "delay", "n_tasks")


SCHEDULING_DELAY_SQL = """
WITH s AS (SELECT job_id, task_index, min(time) AS s FROM task_events WHERE event_type = 0 GROUP BY 1, 2),
d AS (
  SELECT s.job_id, s.task_index, s.s,
    (SELECT min(time) FROM task_events e WHERE e.job_id = s.job_id AND e.task_index = s.task_index
       AND e.event_type = 1 AND e.time >= s.s) AS q,
    (SELECT max(scheduling_class) FROM task_events e WHERE e.job_id = s.job_id AND e.task_index = s.task_index
       AND e.event_type = 0 AND e.time = s.s) AS scheduling_class
  FROM s)
SELECT scheduling_class, count(*)::BIGINT AS n_tasks, avg(q - s) AS mean_us, stddev_pop(q - s) AS stddev_us,
       min(q - s)::BIGINT AS min_us, max(q - s)::BIGINT AS max_us
FROM d WHERE q IS NOT NULL AND s >= 600000000 GROUP BY 1
"""


def job_duration(job_events: DataFrame) -> DataFrame:
    """Job run time from its first SCHEDULE to its first ending event, per class."""
    w = Window.partitionBy("job_id")
    is_sched = F.col("event_type") == SCHEDULE
    rows = job_events.withColumn("start", F.min(F.when(is_sched, F.col("time"))).over(w))
    ending = F.col("event_type").between(2, 6) & (F.col("time") >= F.col("start"))
    per = rows.groupBy("job_id").agg(
        F.first("start").alias("start"),
        F.min(F.when(ending, F.col("time"))).alias("end"),
        F.max(F.when(is_sched & (F.col("time") == F.col("start")), F.col("scheduling_class")))
        .alias("scheduling_class"))
    runs = (per.filter(F.col("start").isNotNull() & F.col("end").isNotNull()
                       & (F.col("start") >= WINDOW_START) & (F.col("end") != AFTER_WINDOW))
            .withColumn("duration", F.col("end") - F.col("start")))
    return _delay_stats(runs, "scheduling_class", "duration", "n_jobs")


JOB_DURATION_SQL = """
WITH s AS (SELECT job_id, min(time) AS st FROM job_events WHERE event_type = 1 GROUP BY 1),
d AS (
  SELECT s.job_id, s.st,
    (SELECT min(time) FROM job_events e WHERE e.job_id = s.job_id AND e.event_type BETWEEN 2 AND 6
       AND e.time >= s.st) AS en,
    (SELECT max(scheduling_class) FROM job_events e WHERE e.job_id = s.job_id AND e.event_type = 1
       AND e.time = s.st) AS scheduling_class
  FROM s)
SELECT scheduling_class, count(*)::BIGINT AS n_jobs, avg(en - st) AS mean_us, stddev_pop(en - st) AS stddev_us,
       min(en - st)::BIGINT AS min_us, max(en - st)::BIGINT AS max_us
FROM d WHERE en IS NOT NULL AND st >= 600000000 AND en <> 9223372036854775807 GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Evictions per machine
# ---------------------------------------------------------------------------


def _eviction_rows(task_events: DataFrame) -> DataFrame:
    return (task_events.filter((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull())
            .select("machine_id", *TASK_KEY, "time").distinct())


def evictions_per_machine(task_events: DataFrame) -> DataFrame:
    """Distinct evictions and evicted tasks per machine, with first and last time."""
    ev = _eviction_rows(task_events)
    per_task = ev.groupBy("machine_id", *TASK_KEY).agg(
        F.count("*").alias("_n"), F.min("time").alias("_first"), F.max("time").alias("_last"))
    return per_task.groupBy("machine_id").agg(
        F.sum("_n").cast("long").alias("n_evictions"), F.count("*").alias("n_tasks"),
        F.min("_first").alias("first_time"), F.max("_last").alias("last_time"))


EVICTIONS_PER_MACHINE_SQL = """
WITH e AS (SELECT DISTINCT machine_id, job_id, task_index, time FROM task_events
           WHERE event_type = 2 AND machine_id IS NOT NULL)
SELECT machine_id, count(*)::BIGINT AS n_evictions, count(DISTINCT (job_id, task_index))::BIGINT AS n_tasks,
       min(time) AS first_time, max(time) AS last_time
FROM e GROUP BY machine_id
"""


def top_evicted_machines(task_events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` machines with the most distinct evictions (ties: lower id first)."""
    per = _eviction_rows(task_events).groupBy("machine_id").agg(F.count("*").alias("n_evictions"))
    top = per.orderBy(F.desc("n_evictions"), F.asc("machine_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_evictions"), F.asc("machine_id")))
    return top.select(rank.alias("rank"), "machine_id", "n_evictions")


TOP_EVICTED_MACHINES_SQL = """
WITH e AS (SELECT machine_id, count(*) AS n FROM (SELECT DISTINCT machine_id, job_id, task_index, time
           FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL) GROUP BY machine_id)
SELECT rank, machine_id, n_evictions FROM (
  SELECT row_number() OVER (ORDER BY n DESC, machine_id)::INTEGER AS rank, machine_id, n::BIGINT AS n_evictions
  FROM e) WHERE rank <= 20
"""


def eviction_cascades(task_events: DataFrame, gap: int = 300 * US_PER_SECOND) -> DataFrame:
    """Evictions that follow each other closely on one machine, as episodes.

    An eviction at most ``gap`` microseconds after the one before it belongs to
    the same episode.  Episodes are found on a machine's distinct eviction
    times, so a storm costs its times in one task, not its evictions.
    """
    evictions = _eviction_rows(task_events)
    w = Window.partitionBy("machine_id").orderBy("time")
    times = evictions.select("machine_id", "time").distinct().withColumn("_previous", F.lag("time").over(w))
    opens = F.col("_previous").isNull() | (F.col("time") - F.col("_previous") > gap)
    episodes = times.select("machine_id", "time", F.last(F.when(opens, F.col("time")), ignorenulls=True).over(w)
                            .alias("start_time"))
    per_task = evictions.join(episodes, ["machine_id", "time"]).groupBy("machine_id", "start_time", *TASK_KEY).agg(
        F.count("*").alias("_n"), F.max("time").alias("_last"))
    per_job = per_task.groupBy("machine_id", "start_time", "job_id").agg(
        F.sum("_n").alias("_n"), F.count("*").alias("_tasks"), F.max("_last").alias("_last"))
    return per_job.groupBy("machine_id", "start_time").agg(
        F.max("_last").alias("end_time"), F.sum("_n").alias("n_evictions"), F.sum("_tasks").alias("n_tasks"),
        F.count("*").alias("n_jobs"))


EVICTION_CASCADES_SQL = """
WITH e AS (SELECT DISTINCT machine_id, job_id, task_index, time FROM task_events
           WHERE event_type = 2 AND machine_id IS NOT NULL),
o AS (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY machine_id ORDER BY time) <= 300000000
                THEN 0 ELSE 1 END AS opens FROM e),
g AS (SELECT *, sum(opens) OVER (PARTITION BY machine_id ORDER BY time) AS episode FROM o)
SELECT machine_id, min(time) AS start_time, max(time) AS end_time, count(*)::BIGINT AS n_evictions,
       count(DISTINCT (job_id, task_index))::BIGINT AS n_tasks, count(DISTINCT job_id)::BIGINT AS n_jobs
FROM g GROUP BY machine_id, episode
"""

# ---------------------------------------------------------------------------
# Placement constraints per class
# ---------------------------------------------------------------------------


def first_class() -> Column:
    """Aggregate: class of the earliest row that has one, by (time, event_type)."""
    return F.min(F.when(F.col("scheduling_class").isNotNull(),
                        F.struct("time", "event_type", "scheduling_class"))).getField("scheduling_class")


def task_first_class(task_events: DataFrame) -> DataFrame:
    """Per task: class of its earliest row with a class, by (time, event_type)."""
    return task_events.groupBy(*TASK_KEY).agg(first_class().alias("scheduling_class"))


def constrained_task_share(task_events: DataFrame, task_constraints: DataFrame) -> DataFrame:
    """Share of tasks carrying placement constraints per class, and their
    mean number of distinct constraints."""
    tasks = task_first_class(task_events)
    constraints = (task_constraints
                   .select(*TASK_KEY, "comparison_operator", "attribute_name", "attribute_value")
                   .distinct()
                   .groupBy(*TASK_KEY).agg(F.count("*").alias("n_constraints")))
    joined = tasks.join(constraints, list(TASK_KEY), "left")
    agg = joined.groupBy("scheduling_class").agg(
        F.count("*").alias("n_tasks"), F.count("n_constraints").alias("n_constrained"),
        F.avg("n_constraints").alias("avg_constraints"))
    return agg.select("scheduling_class", "n_tasks", "n_constrained",
                      ratio("n_constrained", "n_tasks").alias("share"), "avg_constraints")


CONSTRAINED_TASK_SHARE_SQL = """
WITH t AS (
  SELECT job_id, task_index,
         arg_min(scheduling_class, (time, event_type, scheduling_class))
           FILTER (WHERE scheduling_class IS NOT NULL) AS scheduling_class
  FROM task_events GROUP BY 1, 2),
c AS (SELECT job_id, task_index, count(*) AS n FROM (
        SELECT DISTINCT job_id, task_index, comparison_operator, attribute_name, attribute_value
        FROM task_constraints) GROUP BY 1, 2)
SELECT scheduling_class, count(*)::BIGINT AS n_tasks, count(c.n)::BIGINT AS n_constrained,
       count(c.n)::DOUBLE / count(*) AS share, avg(c.n) AS avg_constraints
FROM t LEFT JOIN c USING (job_id, task_index) GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _te(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "task_events")


def class_distribution_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Job and task counts per scheduling class; both distributions stored as a list."""
    df = class_distribution(read_table(spark, trace_dir, "job_events"), _te(spark, trace_dir))
    return stored(spark, "class_distribution", df, store_lists("entity", ["scheduling_class"]))


def eviction_probability_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Eviction probability per class; (class, probability) pairs stored in class order."""
    df = eviction_probability(_te(spark, trace_dir), INTENDED)
    return stored(spark, "eviction_probability", df, store_pairs("scheduling_class", "probability"))


def eviction_probability_literal_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return eviction_probability(_te(spark, trace_dir), LITERAL)


def machines_per_job_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Machines-per-job histogram, stored sorted by machine count."""
    df = machines_per_job(_te(spark, trace_dir))
    return stored(spark, "machines_per_job", df, store_histogram("n_machines", "n_jobs"))


def machines_per_job_by_class_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machines_per_job_by_class(_te(spark, trace_dir))


def eviction_probability_by_priority_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return eviction_probability_by_priority(_te(spark, trace_dir))


def failure_probability_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return failure_probability(_te(spark, trace_dir))


def task_final_state_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return task_final_state(_te(spark, trace_dir))


def job_final_state_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return job_final_state(read_table(spark, trace_dir, "job_events"))


def scheduling_delay_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return scheduling_delay(_te(spark, trace_dir))


def job_duration_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return job_duration(read_table(spark, trace_dir, "job_events"))


def tasks_per_job_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return tasks_per_job(_te(spark, trace_dir))


def class_priority_matrix_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return class_priority_matrix(_te(spark, trace_dir))


def task_attempts_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return task_attempts(_te(spark, trace_dir))


def evictions_per_machine_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return evictions_per_machine(_te(spark, trace_dir))


def top_evicted_machines_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return top_evicted_machines(_te(spark, trace_dir))


def constrained_task_share_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return constrained_task_share(_te(spark, trace_dir), read_table(spark, trace_dir, "task_constraints"))




def eviction_cascades_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return eviction_cascades(_te(spark, trace_dir))
