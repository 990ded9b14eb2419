"""How many machines could take a task under its placement constraints.

A machine's attributes hold from one of its attribute rows to the next: a
period.  For a part of the machines, a bitmap over their periods says where a
constraint is met.  The bitmaps of a set of constraints are intersected once,
whatever the number of tasks that share the set, and the periods left are
counted at each submission time by binary search.  Tasks never meet machines.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.schema import AFTER_WINDOW, OP_EQUAL, OP_LESS_THAN, OP_NOT_EQUAL, TASK_KEY
from tracelens.session import ship_package
from tracelens.sources.tables import read_table

INTEGER = re.compile(r"-?[0-9]+")
ROWS_PER_PART = 200_000     # attribute rows whose machines share one set of bitmaps; constraints asked of them at once


def satisfies(value: str, operator: int, wanted: str) -> bool:
    """Whether a machine's attribute value meets a constraint; comparisons need integers."""
    if operator == OP_EQUAL:
        return value == wanted
    if operator == OP_NOT_EQUAL:
        return value != wanted
    if not (INTEGER.fullmatch(value) and INTEGER.fullmatch(wanted)):
        return False
    return int(value) < int(wanted) if operator == OP_LESS_THAN else int(value) > int(wanted)


class PeriodIndex:
    """Bitmaps over the periods of some machines, built from their attribute
    rows: one per machine, time and name."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values(["machine_id", "time"], kind="stable")
        machines, times = rows["machine_id"].to_numpy(), rows["time"].to_numpy()
        new_machine = np.append(True, machines[1:] != machines[:-1])[:len(rows)]
        opens = new_machine | np.append(True, times[1:] != times[:-1])[:len(rows)]
        self.starts = times[opens]
        self.first = np.maximum.accumulate(np.where(new_machine[opens], np.arange(len(self.starts)), 0))
        last = np.append(new_machine[opens][1:], True)[:len(self.starts)]
        self.ends = np.where(last, AFTER_WINDOW, np.append(self.starts[1:], AFTER_WINDOW)[:len(self.starts)])
        self.last = last
        self.names = {name: (own["period"].to_numpy(), *pd.factorize(own["value"])) for name, own in
                      rows.assign(period=np.cumsum(opens) - 1)[["attribute_name", "value", "period"]].groupby("attribute_name")}
        self.met: dict[tuple, np.ndarray] = {}

    def bitmap(self, operator: int, name: str, wanted: str) -> np.ndarray:
        """The periods in which a constraint is met; a missing attribute is empty text."""
        key = operator, name, wanted
        if key not in self.met:
            set_in, codes, values = self.names.get(name, (np.zeros(0, int), np.zeros(0, int), []))
            latest = np.full(len(self.starts), -1)
            latest[set_in] = np.arange(len(set_in))
            # Carried on through later periods, but not to the next machine.
            periods = np.maximum.accumulate(np.where(latest >= 0, np.arange(len(latest)), -1))
            known = periods >= self.first
            met = np.full(len(latest), satisfies("", operator, wanted))
            answers = np.array([satisfies(v, operator, wanted) for v in values], bool)
            met[known] = answers[codes[latest[periods[known]]]]
            self.met[key] = np.packbits(met)
        return self.met[key]

    def count(self, constraints: list[tuple], times: np.ndarray) -> np.ndarray:
        """Machines that meet all constraints at each time."""
        both = np.bitwise_and.reduce([self.bitmap(*c) for c in constraints])
        left = np.unpackbits(both, count=len(self.starts)).astype(bool)
        begun = np.searchsorted(np.sort(self.starts[left]), times, "right")
        return begun - np.searchsorted(np.sort(self.ends[left & ~self.last]), times, "right")


def count_asked(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Of the machines in ``rows``, how many meet each set of constraints at each time."""
    n = np.zeros(len(asked), "int64")
    if len(rows) and len(asked):
        index, sets, times = PeriodIndex(rows), asked["constraints"].to_numpy(), asked["time"].to_numpy()
        for own in asked.groupby("set_id").indices.values():    # sets are many: no frame for each
            n[own] = index.count([(c["comparison_operator"], c["attribute_name"], c["value"]) for c in sets[own[0]]], times[own])
    return asked[["set_id", "time"]].astype({"set_id": object}).assign(n=n)


def constraint_eligible_machines(task_constraints: DataFrame, machine_attributes: DataFrame, parts: int = 1) -> DataFrame:
    """Per constrained task, its distinct constraints and the machines that met
    them all when it was first submitted.

    Only machines with an attribute row by then count.  ``parts`` splits the
    machines, and the pairs of constraints and time, over as many tasks each.
    """
    empty = F.lit("")
    constraint = F.struct("comparison_operator", "attribute_name", F.coalesce("attribute_value", empty).alias("value"))
    tasks = (task_constraints.groupBy(*TASK_KEY)
             .agg(F.min("time").alias("time"), F.sort_array(F.collect_set(constraint)).alias("constraints"))
             .withColumn("set_id", F.sha2(F.to_json("constraints"), 256)))
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = (tasks.groupBy("set_id", "time").agg(F.first("constraints").alias("constraints"))
             .select("*", F.pmod(F.xxhash64("set_id", "time"), F.lit(parts)).cast("int").alias("share"), every.alias("part")))
    text = F.when(F.col("attribute_deleted") != 1, F.col("attribute_value"))
    latest = F.max(F.struct("attribute_deleted", F.coalesce(text, empty).alias("value")))
    attributes = (machine_attributes.groupBy("machine_id", "attribute_name", "time").agg(latest.alias("latest"))
                  .select("machine_id", "attribute_name", "time", "latest.value",
                          F.pmod(F.xxhash64("machine_id"), F.lit(parts)).cast("int").alias("part"), every.alias("share")))

    counted = (attributes.groupBy("part", "share").cogroup(asked.groupBy("part", "share"))
               .applyInPandas(count_asked, "set_id string, time long, n long").groupBy("set_id", "time").agg(F.sum("n").alias("n")))
    return (tasks.join(counted, ["set_id", "time"], "left")
            .select(*TASK_KEY, F.size("constraints").cast("long").alias("n_constraints"), F.coalesce("n", F.lit(0)).alias("n_eligible")))


CONSTRAINT_ELIGIBLE_MACHINES_SQL = """
WITH tasks AS (SELECT job_id, task_index, min(time) AS s FROM task_constraints GROUP BY 1, 2),
wanted AS (SELECT DISTINCT job_id, task_index, comparison_operator AS op, attribute_name AS name, coalesce(attribute_value, '') AS w
           FROM task_constraints),
candidates AS (SELECT job_id, task_index, s, machine_id FROM tasks
               JOIN (SELECT machine_id, min(time) AS t FROM machine_attributes GROUP BY 1) ON t <= s),
latest AS (
  SELECT c.job_id, c.task_index, c.machine_id, a.attribute_name AS name,
         arg_max(CASE WHEN attribute_deleted = 1 THEN '' ELSE coalesce(attribute_value, '') END,
                 (a.time, attribute_deleted, coalesce(attribute_value, ''))) AS v
  FROM candidates c JOIN machine_attributes a ON a.machine_id = c.machine_id AND a.time <= s
  WHERE (c.job_id, c.task_index, a.attribute_name) IN (SELECT (job_id, task_index, name) FROM wanted) GROUP BY ALL),
judged AS (
  SELECT c.job_id, c.task_index, c.machine_id, coalesce(v, '') AS v, w, op
  FROM candidates c JOIN wanted USING (job_id, task_index) LEFT JOIN latest USING (job_id, task_index, machine_id, name)),
met AS (
  SELECT job_id, task_index, machine_id, bool_and(CASE op WHEN 0 THEN v = w WHEN 1 THEN v <> w ELSE
           regexp_full_match(v, '-?[0-9]+') AND regexp_full_match(w, '-?[0-9]+')
           AND CASE op WHEN 2 THEN try_cast(v AS HUGEINT) < try_cast(w AS HUGEINT) ELSE try_cast(v AS HUGEINT) > try_cast(w AS HUGEINT) END END) AS ok
  FROM judged GROUP BY 1, 2, 3)
SELECT job_id, task_index, (SELECT count(*) FROM wanted w WHERE w.job_id = t.job_id AND w.task_index = t.task_index) AS n_constraints,
       (SELECT count(*) FROM met m WHERE m.job_id = t.job_id AND m.task_index = t.task_index AND ok) AS n_eligible
FROM tasks t
"""


def constraint_eligible_machines_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    ship_package(spark)
    constraints, attributes = (read_table(spark, trace_dir, t) for t in ("task_constraints", "machine_attributes"))
    parts = max(constraints.count(), attributes.count()) // ROWS_PER_PART + 1
    return constraint_eligible_machines(constraints, attributes, parts)
