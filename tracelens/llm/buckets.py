"""Comparing the members of buckets without one task per bucket.

A bucket with many members is dealt into cells, each holding two shares of the
bucket, so that every pair of members meets in exactly one cell and no cell
outgrows a task.  ``cell_frames`` feeds whole cells to a function, many per
frame, and ``pairs`` walks their pairs in vectorised steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members in one share of a bucket.
SHARE = 2048
#: Rows that are compared at once, or one larger cell.
FRAME_ROWS = 16384


def with_company(members: DataFrame, bucket: list[str]) -> DataFrame:
    """The members of buckets that hold two or more."""
    shared = members.groupBy(*bucket).agg(F.count("*").alias("n")).filter("n > 1").select(*bucket)
    return members.join(shared, bucket, "left_semi")


def cells(members: DataFrame, bucket: list[str], member: str) -> DataFrame:
    """``members`` dealt into cells, those of large buckets once per share.

    Adds ``share`` (the member's own share) and ``low``, ``high`` (the shares
    that meet in the cell).  A bucket of one share has one cell.
    """
    large = (members.groupBy(*bucket).agg(F.count("*").alias("n")).filter(F.col("n") > SHARE)
             .select(*bucket, F.ceil(F.col("n") / SHARE).cast("int").alias("shares")))
    dealt = (members.join(large, bucket, "left")
             .withColumn("shares", F.coalesce("shares", F.lit(1)))
             .withColumn("share", F.pmod(F.xxhash64(member), F.col("shares")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))))
    return (dealt.withColumn("low", F.least("share", "other")).withColumn("high", F.greatest("share", "other"))
            .drop("shares", "other"))


def cell_frames(dealt: DataFrame, bucket: list[str],
                compare: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``compare(frame, cell)`` to frames of whole cells; ``cell`` numbers
    the cell of every row."""
    key = [*bucket, "low", "high"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, held = None, []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) < FRAME_ROWS:
                continue
            frame, held = pd.concat(held if rest is None else [rest, *held], ignore_index=True), []
            opens = _opens(frame, key)
            last = np.flatnonzero(opens)[-1]      # the last cell may go on in the next frame
            rest = frame.iloc[last:]
            if last:
                yield compare(frame.iloc[:last], np.cumsum(opens[:last]))
        if held or rest is not None:
            frame = pd.concat(held if rest is None else [rest, *held], ignore_index=True)
            if len(frame):
                yield compare(frame, np.cumsum(_opens(frame, key)))

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInPandas(run, schema)


def _opens(frame: pd.DataFrame, key: list[str]) -> np.ndarray:
    opens = np.zeros(len(frame), bool)
    opens[:1] = True
    for name in key:
        values = frame[name].to_numpy()
        opens[1:] |= values[1:] != values[:-1]
    return opens


def pairs(cell: np.ndarray, share: np.ndarray, low: np.ndarray, high: np.ndarray
          ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs that each cell has to compare, one distance
    between rows at a time, so that no step holds more than one pair per row."""
    row, step = np.arange(len(cell)), 1
    while len(row := row[row + step < len(cell)]):
        row = row[cell[row] == cell[row + step]]
        own = (low[row] == high[row]) | (share[row] != share[row + step])
        yield row[own], row[own] + step
        step += 1


class Groups:
    """Groups of rows that links have joined, each named by its lowest row."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(self.root, a, b)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
