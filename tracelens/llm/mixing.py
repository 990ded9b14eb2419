"""Mixing sources to target weights by weighted fair queueing.

The documents of a source queue up in a shuffled order, as often as the source
may repeat.  Each copy gets a virtual finish time: the tokens of its source up
to and including it, divided by the source's weight.  All copies are sorted by
that time over the whole cluster, and the mix is the longest prefix that fits
the budget.  A source that has run out leaves its share to the others, so the
prefix meets the weights as far as the sources reach.

Everything is DataFrame operations.  Running totals over the cluster sort by
range and add up the totals of the ranges before, so no task sees all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.session import shared_folder

#: What separates words: a word is a run of other characters.
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_totals(rows: DataFrame, order: list[Column], totals: dict[str, str]) -> DataFrame:
    """``rows`` with running totals (new column -> summed column) in ``order``,
    which should leave no ties.  The rows are written once, in ranges."""
    placed = (rows.withColumn("_order", F.struct(*order)).repartitionByRange("_order")
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, however many rows there are.
    ranges = (placed.groupBy("_range").agg(*[F.sum(c).alias(f"_{new}") for new, c in totals.items()])
              .select("_range", *[F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in totals]))
    inside = Window.partitionBy("_range").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.join(ranges, "_range")
            .select(*rows.columns, *[(F.sum(c).over(inside) + F.col(f"_{new}")).alias(new) for new, c in totals.items()]))


def share_budget(sources: DataFrame, budget: float) -> DataFrame:
    """``sources`` (with ``source``, ``weight`` and ``cap``) plus ``target``: the
    budget shared by weight; what a cap cuts off is shared again by weight."""
    ranked = running_totals(sources.withColumn("full_at", F.col("cap") / F.col("weight")),
                            [F.col("full_at"), F.col("place")], {"caps": "cap", "weights": "weight"}).checkpoint()
    every = ranked.agg(F.sum("weight")).first()[0] or 0
    # Up to here the budget suffices even if all others have got as much per weight.
    full = ranked.filter(F.col("caps") + F.col("full_at") * (every - F.col("weights")) <= budget)
    caps, weights = full.agg(F.coalesce(F.max("caps"), F.lit(0)), F.coalesce(F.max("weights"), F.lit(0))).first()
    level = (budget - caps) / (every - weights) if every > weights else float("inf")
    return ranked.select(*sources.columns, F.least(F.col("cap").cast("double"), F.col("weight") * level).alias("target"))


def mix(docs: DataFrame, weight: Column, *, share: float, max_repeats: int = 2, seed: int = 0,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(id_col, source, size, source_size, target, copies, taken)``, one row per row of ``docs``.

    ``weight`` may use ``source`` and ``place``, the source's position in
    code-point order from 0, null last; it must be positive.  The budget is
    ``share`` times all words, as far as ``max_repeats`` copies of everything
    reach.  ``copies`` says how often the mix takes a document whole, ``taken``
    how many words that makes.  Null is a source like any other; a null text
    has size 0 and is taken along.  Rows alike in id and source are taken
    alike.  Reruns agree: only the seed, ids and sources decide the shuffle.
    """
    shared_folder(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        n_words(F.col(text_col)).alias("size")).checkpoint()
    named = [F.col("source").isNull(), F.col("source")]
    sources = (running_totals(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("one")),
                              named, {"place": "one", "ends": "source_size"})
               .withColumn("place", F.col("place") - 1).withColumn("weight", weight.cast("double"))
               .withColumn("cap", max_repeats * F.col("source_size")).drop("one"))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    budget = min(share, max_repeats) * words
    sources = share_budget(sources, budget).withColumnRenamed("source", "_source").checkpoint()

    shuffled = F.xxhash64(F.lit(seed), "id")
    queued = (running_totals(sized.withColumn("shuffled", shuffled), [*named, F.col("shuffled"), F.col("id")],
                             {"through": "size"})
              .join(sources, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("served", F.col("through") - F.col("ends") + F.col("source_size")).checkpoint())

    def turn(copy: Column) -> Column:
        """Place of a copy in the mix: virtual finish time, then what breaks ties."""
        finish = (F.col("served") + copy * F.col("source_size")) / F.col("weight")
        return F.struct(finish.alias("finish"), F.col("place").alias("place"), F.col("shuffled").alias("shuffled"),
                        F.col("id").alias("id"), copy.cast("int").alias("copy"))

    copies = (queued.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("copy"))
              .select("size", turn(F.col("copy")).alias("turn")))
    last = (running_totals(copies, [F.col("turn")], {"mixed": "size"}).filter(F.col("mixed") <= budget)
            .agg(F.max("turn").alias("turn")).first()["turn"])
    n = F.lit(0)
    if last is not None:
        kinds = dict(copies.select("turn.*").dtypes)
        end = F.struct(*[F.lit(last[name]).cast(kind).alias(name) for name, kind in kinds.items()])
        n = sum(((turn(F.lit(k)) <= end).cast("int") for k in range(max_repeats)), n)
    return (queued.withColumn("copies", n)
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def take(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, those without an id or source included."""
    often = (mixed.filter("copies > 0").groupBy(F.col(id_col).alias("_id"), F.col("source").alias("_source"))
             .agg(F.max("copies").alias("_copies")))
    return (docs.join(often, F.col(id_col).eqNullSafe(F.col("_id")) & F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
