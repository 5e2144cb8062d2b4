"""Mixing corpus sources to target weights, with a limit on how often a document may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spreadscan.llm.staging import staged

#: Documents of one source are dealt to this many hash slices, so no source meets in one task.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources of (source, source_size, weight).

    The budget is shared by weight. A source stops at ``max_epochs`` times its size, and what it
    can't take is shared again by weight among the others, until none is above its limit. Only
    two sums reach the Spark driver in each step. Sources of weight 0 or null get nothing.
    """
    weight, full = F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.col("source_size") * F.lit(float(max_epochs))
    level, capped = 0.0, -1
    while True:
        above = full <= weight * F.lit(level) if level else F.lit(False)
        taken, free, n = sources.agg(
            F.coalesce(F.sum(F.when(above, full)), F.lit(0.0)), F.coalesce(F.sum(F.when(~above, weight)), F.lit(0.0)),
            F.coalesce(F.sum(above.cast("long")), F.lit(0))).first()
        if n == capped or free <= 0:
            break
        level, capped = max(level, (budget - taken) / free), n
    return sources.withColumn("target", F.least(full, weight * F.lit(level)))


def plan_mix(docs: DataFrame, weights: DataFrame, epochs: float = 1.5, max_epochs: float = 2.0,
             seed: int = 42) -> DataFrame:
    """How often each document enters the mix: (doc_id, source, size, source_size, target, epochs).

    ``docs`` has (doc_id, source, size) and ``weights`` (source, weight); null is a source of its
    own, and a source without weight gets nothing. The mix holds ``epochs`` times all words. A
    document enters once for each whole repetition of its source. For the fraction left, the
    documents are put in a seeded random order and taken until the fraction's words are reached,
    so a source misses its target by half a document at most. The running sums come from sums of
    hash slices; equal rows are told apart by nothing, so their order can't change any total.
    """
    docs = staged(docs.select("doc_id", "source", "size"), "sizes")  # so texts are read once
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sizes.join(weights.select(F.col("source").alias("_s"), "weight").dropDuplicates(["_s"]),
                         F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    plan = water_fill(sources, epochs * total, max_epochs)
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    dealt = docs.select("doc_id", "source", "size", order.alias("_order")).withColumn(
        "_slice", F.pmod(F.shiftrightunsigned("_order", 40), F.lit(SLICES)))
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = dealt.groupBy("source", "_slice").agg(F.sum("size").alias("_sum")).withColumn(
        "_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    slices = slices.join(plan.select(F.col("source").alias("_s"), "source_size", "target"),
                         F.col("source").eqNullSafe(F.col("_s")))
    slices = slices.select(F.col("source").alias("_s"), F.col("_slice").alias("_t"), "_before", "source_size", "target")
    running = Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = dealt.withColumn("_upto", F.sum("size").over(running)).join(
        slices, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_t")))
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    part = F.col("target") - whole * F.col("source_size")
    middle = F.col("_before") + F.col("_upto") - F.col("size") / 2
    return rows.select("doc_id", "source", "size", "source_size", "target",
                       (whole + (middle < part).cast("long")).cast("int").alias("epochs"))


def mix(docs: DataFrame, weights: DataFrame, epochs: float = 1.5, max_epochs: float = 2.0, seed: int = 42) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as :func:`plan_mix` says, with its own columns.

    Ids are expected to be unique; rows that share an id and a source are repeated alike.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = plan_mix(sized, weights, epochs, max_epochs, seed).where(F.col("epochs") > 0)
    plan = plan.groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_s")).agg(F.max("epochs").alias("_epochs"))
    joined = docs.join(plan, docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_s")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_epochs"))).select(*(docs[c] for c in docs.columns))
