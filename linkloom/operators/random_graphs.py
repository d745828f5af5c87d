"""Random graphs for benchmarks: R-MAT links and log-normal out-degrees.

All random numbers are hashes of the seed and of what they decide (the number
of a draw, a vertex, an edge).  So the same parameters always give the same
rows, however Spark deals out the work or repeats lost tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.steps import cut

#: Probability that the next binary digits of (src, dst) are 0,0 / 0,1 / 1,0 / 1,1.
RMAT_SHARES = (0.45, 0.15, 0.15, 0.25)
#: Draws or vertices handled by one task, and edges of one vertex made at once.
TASK_ROWS, EDGE_BLOCK = 5_000_000, 1 << 16
#: Parts into which the draws are split to find where drawing ends.
_SPANS = 4096


def _range(spark: SparkSession, start: int, end: int) -> DataFrame:
    tasks = max(spark.sparkContext.defaultParallelism, (end - start) // TASK_ROWS)
    return spark.range(start, end, numPartitions=tasks)


def _rmat_draws(spark: SparkSession, start: int, end: int, digits: int, seed: int) -> DataFrame:
    """``(src, dst, draw)`` for the draws from ``start`` to ``end``; two digits are taken from each hash."""
    src, dst = F.lit(0).cast("long"), F.lit(0).cast("long")
    first, second, third = (int(sum(RMAT_SHARES[:k]) * 2**32) for k in (1, 2, 3))
    draws = _range(spark, start, end).withColumns({f"h{k}": F.xxhash64(F.lit(seed), F.lit(k), "id") for k in range((digits + 1) // 2)})
    for digit in range(digits):
        value = F.shiftrightunsigned(f"h{digit // 2}", 32 * (digit % 2)).bitwiseAND(F.lit(2**32 - 1))
        high = value >= second
        right = ((value >= first) & ~high) | (value >= third)
        src = F.shiftleft(src, 1) + high.cast("long")
        dst = F.shiftleft(dst, 1) + right.cast("long")
    return draws.select(src.alias("src"), dst.alias("dst"), F.col("id").alias("draw"))


def _end_of_first(pairs: DataFrame, wanted: int, end: int) -> int:
    """The number of the draw after which there are ``wanted`` different pairs."""
    lo = 0
    while end - lo > 1:
        width = -(-(end - lo) // _SPANS)
        span = F.floor((F.col("draw") - lo) / width)
        counts = pairs.filter((F.col("draw") >= lo) & (F.col("draw") < end)).groupBy(span.alias("span")).count().orderBy("span")
        for span, count in counts.collect():  # at most _SPANS rows
            if count >= wanted:
                lo, end = lo + span * width, min(end, lo + (span + 1) * width)
                break
            wanted -= count
    return end


def rmat_graph(spark: SparkSession, n: int, e: int, seed: int = 0) -> DataFrame:
    """Exactly ``e`` different pairs ``(src, dst)`` of ids below the smallest power of two that is at least ``n``.

    At each binary digit of the ids the pair's two digits are drawn with the
    probabilities ``RMAT_SHARES``.  Pairs drawn before are dropped until there
    are ``e``.  The closer ``e`` comes to all pairs, the more draws it takes.
    """
    digits = max(0, math.ceil(math.log2(n))) if n > 0 else 0
    if n < 1 or e < 0 or e > 4**digits:
        raise ValueError(f"no {e} different pairs among {n} vertices")
    pairs = spark.createDataFrame([], "src long, dst long, draw long")
    drawn, found = 0, 0
    while found < e:
        more = drawn + max(1000, e + e // 8 - drawn, drawn)
        draws = pairs.union(_rmat_draws(spark, drawn, more, digits, seed))
        pairs = cut(draws.groupBy("src", "dst").agg(F.min("draw").alias("draw")))
        drawn, found = more, pairs.count()
    last = _end_of_first(pairs, e, drawn) if e else 0
    return pairs.filter(F.col("draw") < last).select("src", "dst")


def _uniform(*parts: Column) -> Column:
    """A number above 0 and below 1 from the hash of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12) + F.lit(0.5)) * F.lit(2.0**-52)


def lognormal_degrees(spark: SparkSession, n: int, mu: float, sigma: float, seed: int) -> DataFrame:
    """``(src, degree)`` for the vertices 0 to ``n - 1``: log-normal numbers rounded down, drawn again while not below ``n``."""

    def drawn(attempt: Column) -> Column:
        size = F.sqrt(-2 * F.log(_uniform(F.lit(seed), F.lit("size"), F.col("id"), attempt)))
        angle = F.cos(2 * math.pi * _uniform(F.lit(seed), F.lit("angle"), F.col("id"), attempt))
        return F.exp(mu + sigma * size * angle)

    waiting, first, attempts, parts = _range(spark, 0, n), 0, 4, []
    while True:
        tries = F.transform(F.sequence(F.lit(first), F.lit(first + attempts - 1)), drawn)
        fitting = F.get(F.filter(tries, lambda x: x < n), F.lit(0))
        tried = cut(waiting.select("id", F.floor(fitting).alias("degree")))
        parts.append(tried.filter("degree is not null").withColumnRenamed("id", "src"))
        waiting = tried.filter("degree is null").select("id")
        if waiting.isEmpty():
            break
        first, attempts = first + attempts, attempts * 2
    degrees = parts[0]
    for part in parts[1:]:
        degrees = degrees.union(part)
    return degrees


def lognormal_graph(spark: SparkSession, n: int, mu: float = 4.0, sigma: float = 1.3, seed: int = 0) -> DataFrame:
    """One row ``(src, dst)`` per edge of ``n`` vertices with log-normal out-degrees.

    Every edge leads to any vertex with equal probability, so repeated edges
    and self-loops occur.  ``mu`` and ``sigma`` are of the degree's logarithm.
    """
    if n < 1:
        return spark.createDataFrame([], "src long, dst long")
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("degree") - 1) / EDGE_BLOCK)))
    start = F.col("block") * EDGE_BLOCK
    nth = F.explode(F.sequence(start, F.least("degree", start + EDGE_BLOCK) - 1))
    return (
        lognormal_degrees(spark, n, mu, sigma, seed)
        .filter("degree > 0")
        .select("src", "degree", blocks.alias("block"))
        .select("src", nth.alias("nth"))
        .select("src", F.pmod(F.xxhash64(F.lit(seed), F.lit("dst"), "src", "nth"), F.lit(n).cast("long")).alias("dst"))
    )
