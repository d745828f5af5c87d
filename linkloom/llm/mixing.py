"""Mix the sources of a corpus to target weights.

Each source gets a target number of words.  A source is read through as often
as its target allows (epochs); what is left of the target is met by part of
one more epoch: documents are put in a random but repeatable order and taken
until the budget is reached.

The order is that of a hash key.  The budget's place in it is found without
sorting a source as a whole: word counts are summed over ``2**12`` key ranges
of each source, the running sum over the ranges shows in which one the budget
ends, and only that range is sorted.  What comes out is one key per source,
which decides for every document on its own.

Documents are taken whole.  The one at the border is taken if that brings the
source nearer to its target, so a source is off by half a document at most.
Rows equal in ``doc_id`` and text are taken or left together.  A null text
has size 0; documents of size 0 come and go with their neighbours in the
order.  A null source is a source like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.operators.steps import cut
from linkloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE, MOST_EPOCHS = 1.5, 2
RANGE_BITS = 12
#: Plans of at most this many sources are sent to every task; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS
) -> DataFrame:
    """``(source, source_size, target)`` out of ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, have ``weights`` in turn and
    divide ``share`` times all words by them.  No target exceeds ``most``
    times its source's size; the excess is divided again among the others.
    """
    order = F.col("source").asc_nulls_last()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(order)) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # the sources that reach their limits are those with the least limit per weight
    filling = Window.orderBy(F.col("limit") / F.col("weight"), order)
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    words_left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", F.struct(F.row_number().over(filling), (words_left / weight_left).alias("words")))
    # the first source that stays under its limit sets the words per weight for all after it
    stays = F.col("level.words") * F.col("weight") <= F.col("limit")
    rows = rows.withColumn("level", F.min(F.when(stays, F.col("level"))).over(everything)["words"])
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, targets: DataFrame | None = None, seed: int = 7) -> DataFrame:
    """How much of each source to take: ``(source, source_size, target, epochs, last_key)``.

    A document is taken ``epochs`` times, and once more if its key is at most
    ``last_key``.  ``targets`` (``source``, ``target``) overrides the targets
    of ``source_targets``.
    """
    sized = cut(docs.select("source", _key(seed).alias("key"), word_count().alias("size")))
    ranges = cut(
        sized.groupBy("source", F.shiftright("key", 64 - RANGE_BITS).alias("range")).agg(F.sum("size").alias("words"))
    )
    totals = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    if targets is None:
        plan = source_targets(totals)
    else:
        plan = totals.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("epochs", full.cast("long")).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = cut(plan)

    def by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = right.withColumnRenamed("source", "_s")
        return left.join(right, F.col("source").eqNullSafe(F.col("_s")), how).drop("_s")

    upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    last = (
        by_source(ranges.withColumn("before", upto - F.col("words")), plan.select("source", "rest"))
        .filter("before < rest and before + words >= rest")
        .select("source", "range", "before", "rest")
    )
    # the range in which the budget ends, in key order; rows of one key count as one
    inside = (
        sized.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
        .join(
            last.withColumnRenamed("source", "_s").withColumnRenamed("range", "_r"),
            F.col("source").eqNullSafe(F.col("_s")) & (F.col("range") == F.col("_r")),
        )
        .groupBy("source", "before", "rest", "key")
        .agg(F.sum("size").alias("size"))
    )
    end = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    keys = (
        inside.withColumn("end", end)
        .groupBy("source")
        .agg(
            F.max(F.when(2 * F.col("end") - F.col("size") <= 2 * F.col("rest"), F.col("key"))).alias("in_range"),
            # null below the lowest range: nothing more is taken
            F.min(F.try_subtract(F.shiftleft(F.shiftright("key", 64 - RANGE_BITS), 64 - RANGE_BITS), F.lit(1))).alias("below_range"),
        )
        .select("source", F.coalesce("in_range", "below_range").alias("last_key"))
    )
    return by_source(plan, keys, "left").drop("rest")


def _planned(rows: DataFrame, plan: DataFrame, source: str) -> DataFrame:
    plan = cut(plan.withColumnRenamed("source", "_source"))
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return rows.join(plan, F.col(source).eqNullSafe(F.col("_source"))).drop("_source")


_TIMES = "epochs + if(_key <= last_key, 1, 0)"


def mixture(docs: DataFrame, targets: DataFrame | None = None, seed: int = 7) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: the words the mix takes of every document, repeats counted."""
    rows = docs.select("doc_id", "source", word_count().alias("size"), _key(seed).alias("_key"))
    return _planned(rows, mix_plan(docs, targets, seed), "source").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce(F.expr(_TIMES), "epochs")).alias("taken")
    )


def mixed(docs: DataFrame, targets: DataFrame | None = None, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, each as often as the mix takes it."""
    rows = docs.select(F.struct("*").alias("_row"), _key(seed).alias("_key"))
    times = F.coalesce(F.expr(_TIMES), "epochs").cast("int")
    return (
        _planned(rows, mix_plan(docs, targets, seed), "_row.source")
        .select("_row", F.explode(F.array_repeat(F.lit(1), times)))
        .select("_row.*")
    )


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """What a mix of 1.5 times the corpus, weighted by source, takes of every document."""
    return mixture(read_table(spark, base, "documents"))
