"""Relational building blocks over event logs and interval series.

All operators take column names as arguments, so they apply to any table of
timestamped state changes or ``[start, end)`` intervals.  Each one is a
small number of shuffles: windows are partitioned by an entity key (a
machine, a task), and per-key work is pre-aggregated so that a hot key holds
at most its distinct time points.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sweep-line values are summed as integers, by default in units of 1e-12, so
# interval sums are exact, independent of row order, and exactly 0 in idle gaps.
FIXED_POINT_SCALE = 1e12


def to_fixed_point(value: Column, scale: float = FIXED_POINT_SCALE) -> Column:
    # floor(x + 0.5) stays in generated code; Spark's round on doubles
    # goes through a decimal object per value.
    return F.floor(value * F.lit(scale) + F.lit(0.5)).cast("long")


def from_fixed_point(value: Column, scale: float = FIXED_POINT_SCALE) -> Column:
    return value.cast("double") / F.lit(scale)


# ---------------------------------------------------------------------------
# State segments over an on/off event log
# ---------------------------------------------------------------------------

def state_segments(events: DataFrame, *, key: str, time: str, kind: str,
                   value: str, horizon: Column, start: int,
                   on_code: int, off_code: int, update_code: int) -> DataFrame:
    """Up and down time of each entity, split into segments of constant value.

    ``events`` holds rows ``(key, time, kind, value)`` without nulls.  Rows of
    one entity are taken in ``(time, kind, value)`` order.  The entity is on
    from ``start`` with the value of its first row.  Rows before ``start``
    only set the state (``off_code`` off, anything else on).  Every later row
    first credits the elapsed time to the current state; then ``on_code``
    switches on, ``off_code`` off, and ``update_code`` closes the current
    segment and opens one carrying the row's value, state unchanged.  The last
    state runs to ``horizon`` (a scalar Column; null gives no segments).

    Returns ``(key, segment, value, time_on, time_off)`` with segments of
    total length 0 dropped and the rest numbered 0, 1, ... per entity.  The
    whole computation shares one partitioning by ``key``.
    """
    t0 = F.lit(start)
    w = Window.partitionBy(key).orderBy(F.col(time), F.col(kind), F.col(value))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pre = F.col(time) < t0
    marker = (F.when(pre, F.when(F.col(kind) == off_code, 0).otherwise(1))
              .when(F.col(kind) == on_code, 1)
              .when(F.col(kind) == off_code, 0))
    is_update = (~pre & (F.col(kind) == update_code)).cast("int")

    rows = (events.select(key, time, kind, value)
            .withColumn("_first_value", F.first(value).over(upto))
            .withColumn("_state", F.coalesce(F.last(marker, ignorenulls=True).over(upto), F.lit(1)))
            .withColumn("_seg", F.sum(is_update).over(upto))
            .withColumn("_seg_value", F.coalesce(
                F.last(F.when(is_update == 1, F.col(value)), ignorenulls=True).over(upto),
                F.col("_first_value")))
            .withColumn("_prev_time", F.lag(time).over(w))
            .withColumn("_prev_state", F.lag("_state").over(w))
            .withColumn("_next_time", F.lead(time).over(w))
            .withColumn("_h", horizon))

    post = F.col(time) >= t0
    end_of_span = F.coalesce(F.col("_next_time"), F.col("_h"))
    def span(s: Column, e: Column, st: Column, sg: Column, v: Column) -> Column:
        return F.struct(s.cast("long").alias("s"), e.cast("long").alias("e"), st.alias("st"),
                        sg.cast("long").alias("sg"), v.alias("v"))

    # The opening span [start, first later row) belongs to segment 0 and to
    # the state left by the rows before ``start``.
    first_post = post & (F.col("_prev_time").isNull() | (F.col("_prev_time") < t0))
    only_pre_last = ~post & F.col("_next_time").isNull()
    spans = F.array_compact(F.array(
        F.when(first_post, span(t0, F.col(time), F.coalesce(F.col("_prev_state"), F.lit(1)),
                                F.lit(0), F.col("_first_value"))),
        F.when(only_pre_last, span(t0, F.col("_h"), F.col("_state"), F.lit(0),
                                   F.col("_first_value"))),
        F.when(post, span(F.col(time), end_of_span, F.col("_state"), F.col("_seg"),
                          F.col("_seg_value"))),
    ))
    exploded = (rows.filter(F.col("_h").isNotNull())
                .select(key, F.explode(spans).alias("sp"))
                .select(key, "sp.*"))
    dur = F.col("e") - F.col("s")
    segs = (exploded.groupBy(key, "sg")
            .agg(F.max("v").alias(value),
                 F.sum(F.when(F.col("st") == 1, dur).otherwise(F.lit(0))).alias("time_on"),
                 F.sum(F.when(F.col("st") == 0, dur).otherwise(F.lit(0))).alias("time_off"))
            .filter((F.col("time_on") + F.col("time_off")) != 0))
    renumber = Window.partitionBy(key).orderBy("sg")
    return segs.select(key, (F.row_number().over(renumber) - 1).cast("long").alias("segment"),
                       value, "time_on", "time_off")


# ---------------------------------------------------------------------------
# Sweep line: overlapping intervals -> disjoint intervals with summed value
# ---------------------------------------------------------------------------

def sweep_timeline(rows: DataFrame, *, keys: list[str], start: str, end: str,
                   value: str, out: str = "usage", points: DataFrame | None = None,
                   scale: float = FIXED_POINT_SCALE) -> DataFrame:
    """Flatten overlapping ``[start, end)`` intervals per key.

    Each row adds ``value`` over its interval.  For every key the distinct
    start and end times, sorted, bound consecutive output intervals carrying
    the summed value of the rows that cover them (exactly 0 in gaps; equal
    neighbours are not merged).  Rows are first reduced to signed deltas per
    distinct boundary, so a hot key costs its distinct boundaries, not its
    rows.  A row with ``end < start`` covers nothing.  Returns
    ``keys + [start, end, out]``.

    Values are rounded to units of ``1 / scale``.  A key's sum must stay below
    ``2**63 / scale`` (nine million by default); smaller values need a larger scale.

    ``points``, with the columns ``keys + ["t"]``, are counted by the same
    pass: a point belongs to the interval with ``start <= t < end``.  Only keys
    with a point are then returned, with ``n_points`` per interval (possibly 0)
    and ``early``: whether a point precedes the key's first interval.
    """
    # A row whose end precedes its start covers nothing, but its times
    # still bound intervals.
    fp = F.when(F.col(end) > F.col(start), to_fixed_point(F.col(value), scale)).otherwise(F.lit(0).cast("long"))
    deltas = rows.select(*keys, F.explode(F.array(
        F.struct(F.col(start).alias("t"), fp.alias("d")),
        F.struct(F.col(end).alias("t"), (-fp).alias("d")),
    )).alias("x")).select(*keys, "x.t", "x.d")
    w = Window.partitionBy(*keys).orderBy("t")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    interval = [F.col("t").alias(start), F.lead("t").over(w).alias(end)]
    if points is None:
        bounds = deltas.groupBy(*keys, "t").agg(F.sum("d").alias("d"))
        swept = bounds.select(*keys, *interval, from_fixed_point(F.sum("d").over(upto), scale).alias(out))
        return swept.filter(F.col(end).isNotNull())
    # A time without a delta holds points only and bounds no interval.
    marks = (deltas.withColumn("n", F.lit(0).cast("long"))
             .unionByName(points.select(*keys, "t", F.lit(None).cast("long").alias("d"), F.lit(1).cast("long").alias("n")))
             .groupBy(*keys, "t").agg(F.sum("d").alias("d"), F.sum("n").alias("n")))
    bounds = (marks.select(*keys, "t", "d", F.sum("d").over(upto).alias("value"),
                           (F.sum("n").over(upto) - F.col("n")).alias("before"),
                           F.sum("n").over(Window.partitionBy(*keys)).alias("all"))
              .filter(F.col("d").isNotNull() & (F.col("all") > 0)))
    swept = bounds.select(*keys, *interval, from_fixed_point(F.col("value"), scale).alias(out),
                          (F.lead("before").over(w) - F.col("before")).alias("n_points"),
                          (F.first("before").over(upto) > 0).alias("early"))
    return swept.filter(F.col(end).isNotNull())


# ---------------------------------------------------------------------------
# Adjacent pairs in an ordered log
# ---------------------------------------------------------------------------

def with_next(df: DataFrame, *, keys: list[str], order: list[Column],
              cols: list[str], prefix: str = "next_") -> DataFrame:
    """Add the next row's ``cols`` within each key, in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df
    for c in cols:
        out = out.withColumn(prefix + c, F.lead(c).over(w))
    return out


def latest_before(rows: DataFrame, states: DataFrame, *, keys: list[str], time: str, out: str) -> DataFrame:
    """Every row of ``rows`` with the latest state of its key at ``time`` or before.

    ``states`` holds ``keys + ["t", out]``, with ``out`` a struct and one row per key
    and ``t``.  Both sides are sorted together once per key; no row is compared
    with every state.  ``out`` is null where no state precedes the row.  The
    states come along as rows of their own, with ``is_state`` and nulls in the
    other columns of ``rows``.
    """
    both = (rows.withColumns({"_t": F.col(time), "is_state": F.lit(False)})
            .unionByName(states.withColumnRenamed("t", "_t").withColumn("is_state", F.lit(True)), allowMissingColumns=True))
    upto = Window.partitionBy(*keys).orderBy("_t", F.desc("is_state")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(out, F.last(out, ignorenulls=True).over(upto)).drop("_t")


def greatest_near(points: DataFrame, events: DataFrame, *, keys: list[str], time: str, within: int,
                  value: str, owner: list[str]) -> DataFrame:
    """The greatest ``value`` among events close to each point that belong to other owners.

    Close means of the same ``keys`` and at most ``within`` away, before or after.
    Time is cut into blocks of twice ``within``, so a point's surroundings are the
    end of one block and the start of the next, and running maxima from both ends
    of every block answer for all points: no point meets each of its events, and a
    key's events are spread over its blocks.  Every point comes back twice, once
    for each block, with the value found there in ``near`` (null for none).
    """
    width = 2 * within
    moved = F.col(time) - width     # room for the latest times
    own = F.struct(*owner)
    probes = F.array(F.struct((moved + within).alias("_at"), F.lit(True).alias("_from_start")),
                     F.struct((moved - within).alias("_at"), F.lit(False).alias("_from_start")))
    rows = (points.select("*", F.inline(probes))
            .unionByName(events.select(*keys, moved.alias("_at"), F.struct(value, own.alias("owner")).alias("_event")),
                         allowMissingColumns=True)
            .withColumn("_block", F.col("_at") - F.pmod("_at", F.lit(width))))
    block = Window.partitionBy(*keys, "_block")
    found = []
    for order in (F.asc("_at"), F.desc("_at")):
        in_order = block.orderBy(order, F.desc("_event"))      # events before the points of their time
        upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        best, side = F.max("_event").over(upto), len(found)
        before = F.max("_event").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumns({f"_best{side}": best, f"_before{side}": before})
        # Whatever an event of another owner beats, or fails to beat, may be second.
        beaten = F.when(F.col("_event.owner") != F.col(f"_before{side}.owner"), F.least("_event", f"_before{side}"))
        rows = rows.withColumn(f"_beaten{side}", beaten).withColumn(f"_second{side}", F.max(f"_beaten{side}").over(upto))
        found.append(F.when(F.col(f"_best{side}.owner") != own, F.col(f"_best{side}.{value}"))
                     .otherwise(F.col(f"_second{side}.{value}")))
    near = F.when(F.col("_from_start"), found[0]).otherwise(found[1])
    return rows.filter(F.col("_from_start").isNotNull()).select(*points.columns, near.alias("near"))


# ---------------------------------------------------------------------------
# Running totals over a global order without a single-partition window
# ---------------------------------------------------------------------------

def keyed_running_sum(df: DataFrame, *, keys: list[str], order: str, values: list[str],
                      bucket_width: int, suffix: str = "_cum") -> DataFrame:
    """Running sums of ``values`` in ascending ``order`` within each key.

    ``order`` must be distinct per key (pre-aggregate first).  Rows are cut
    into ``bucket_width`` ranges of ``order``; per-bucket totals (a small
    table) give each bucket's starting offset, and the running sum inside a
    bucket is a window partitioned by key and bucket.  No step moves all rows
    of a key into one partition.  Nulls are keys like others.  Adds
    ``<value><suffix>`` columns.
    """
    b = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    with_b = df.withColumn("_bucket", b)
    totals = with_b.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    prior = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("_bucket").alias("_of_bucket"), *[F.col(k).alias(f"_of_{k}") for k in keys], *[
        F.coalesce(F.sum(f"_tot_{v}").over(prior), F.lit(0)).alias(f"_off_{v}") for v in values])
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    joined = with_b.join(offsets, reduce(and_, same, F.col("_bucket") == F.col("_of_bucket")))
    for v in values:
        joined = joined.withColumn(v + suffix, F.col(f"_off_{v}") + F.sum(v).over(inner))
    return joined.drop("_bucket", "_of_bucket", *[f"_of_{k}" for k in keys], *[f"_off_{v}" for v in values])


def global_running_sum(df: DataFrame, *, order: str, values: list[str],
                       bucket_width: int, suffix: str = "_cum") -> DataFrame:
    """:func:`keyed_running_sum` across all rows."""
    return keyed_running_sum(df, keys=[], order=order, values=values, bucket_width=bucket_width, suffix=suffix)


def grid_averages(changes: DataFrame, grid: DataFrame, *, key: str, values: list[str], start: int, width: int) -> DataFrame:
    """Averages of step functions over the cells of a regular time grid.

    A row of ``changes`` moves the functions ``values`` of its ``key`` by the given
    amounts (decimals; null for none) at time ``t``, or from ``start`` on if it
    comes earlier.  It is weighed with the rest of its own cell, and fully in
    later ones, so no row is repeated per cell.  ``grid`` holds the wanted cells
    ``(key, cell)``; they are few, and all of them are returned.
    """
    t = F.greatest(F.col("t"), F.lit(start))
    cell = F.floor((t - start) / width)
    rest = ((cell + 1) * width - (t - start)).cast("decimal(18,0)")
    per_cell = (changes.select(key, cell.alias("cell"), rest.alias("rest"), *values).groupBy(key, "cell")
                .agg(*[F.sum(v).alias(f"step_{v}") for v in values], *[F.sum(F.col(v) * F.col("rest")).alias(f"area_{v}") for v in values]))
    earlier = Window.partitionBy(key).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)

    def average(v: str) -> Column:
        before = F.coalesce(F.sum(f"step_{v}").over(earlier), F.lit(0)).cast("double")
        return (before + F.coalesce(F.col(f"area_{v}"), F.lit(0)).cast("double") / width).alias(v)

    return grid.join(per_cell, [key, "cell"], "left").select(key, "cell", *[average(v) for v in values])


def global_next(df: DataFrame, *, order: str, bucket_width: int, out: str | None = None) -> DataFrame:
    """Add the next row's ``order`` value across all rows (``next_<order>``).

    ``order`` must be distinct per row.  Within a bucket of ``bucket_width``
    the next value is a ``lead``; the last row of a bucket takes the first
    value of the next non-empty bucket, found on the small per-bucket table.
    """
    out = out or f"next_{order}"
    with_b = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)).cast("long"))
    firsts = with_b.groupBy("_bucket").agg(F.min(order).alias("_first"))
    later = Window.orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    following = firsts.select("_bucket", F.min("_first").over(later).alias("_following"))
    inner = Window.partitionBy("_bucket").orderBy(order)
    return (with_b.join(following, "_bucket")
            .withColumn(out, F.coalesce(F.lead(order).over(inner), F.col("_following")))
            .drop("_bucket", "_following"))
