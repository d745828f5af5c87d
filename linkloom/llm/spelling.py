"""Group spelling variants: rare words one edit away from a much more common word.

Two words are near if they differ by exactly one inserted, deleted or replaced
code point.  That is so exactly when their common prefix and common suffix
together reach the longer word's length less one.

1. Two near words share the first half of their characters or the rest, so
   every word is dealt to the groups of its halves; of two near words' groups
   exactly one counts the pair.
2. The words of a task are sorted by group, laid out as padded matrices of
   code points, once from the left and once from the right, and compared
   block against block.  A group of more than ``BLOCK`` words is cut into
   blocks, and every two of its blocks meet in a task of their own.
3. Tasks return a count and the most common near word for each word, never
   pairs.  A word's form is that near word if it is ``ratio`` times as common.
4. Forms are followed to the last one by doubling the steps taken in each round.

Words are compared code point by code point; case and accents matter.  A null
text has no words, a null word is ignored, and a table without rows gives one
without rows.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.steps import cut

#: Runs of letters of the languages written with the Latin-1 alphabet, after ``A-Z`` became ``a-z``.
LETTERS = r"[a-zÀ-ÿ]+"
MIN_CHARS, MIN_COUNT, RATIO = 6, 5, 5
#: Most words of one group in a block, rows of one task, and words on each side of a matrix comparison.
BLOCK, TASK_ROWS, TILE = 4096, 200_000, 256
#: Most code points in one side of a comparison; words longer than that are compared one by one.
TILE_CHARS = 1 << 20


def document_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every word of every ``text``, in lower case as far as ``A-Z`` goes."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(f"({LETTERS})"))
    return docs.select("doc_id", F.explode(words).alias("word"))


def word_counts(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of the words that are long and frequent enough."""
    counts = words.filter(F.char_length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= min_count)


def _grouped(counts: DataFrame) -> DataFrame:
    """One row for each word and group it is compared in: ``part``, ``unit``, ``block``, ``short``, ``start``, ``word``, ``n``.

    A group holds words of ``short`` and ``short + 1`` characters that share
    the first half of ``short`` characters (``start``) or the rest.
    """
    length = F.char_length("word")
    half = F.floor(F.col("short") / 2).cast("int")
    rows = counts.select("word", "n", F.explode(F.array(length, length - 1)).alias("short")).filter("short > 0")
    rows = rows.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("start"))
    shared = F.when(F.col("start"), F.left("word", half)).otherwise(F.right("word", F.col("short") - half))
    rows = rows.withColumn("group", F.xxhash64("short", "start", shared))
    # a group without a word of the shorter length has no pair of its own
    paired = (F.count(F.lit(1)) > 1) & (F.min(length) == F.min("short"))
    sizes = rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), paired.alias("paired"))
    sizes = sizes.filter("paired").drop("paired")
    block = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    rows = rows.join(sizes, "group").withColumn("block", block)
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    unit = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    # words of one block meet where the block meets itself
    own = F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block"))
    return rows.select(unit.alias("unit"), own.alias("block"), "short", "start", "word", "n")


def _layout(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word, padded with 0 after its end, and the words' lengths."""
    return np.array(words, dtype=str).view(np.uint32).reshape(len(words), -1), np.fromiter(map(len, words), np.int64)


def _shared(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Number of equal leading code points of every row of ``a`` and every row of ``b``, at most ``most``."""
    alike = np.ones(most.shape, bool)
    count = np.zeros(most.shape, np.int32)
    for k in range(min(a.shape[1], b.shape[1])):
        alike &= a[:, k, None] == b[:, k]
        if not alike.any():
            break
        count += alike
    return np.minimum(count, most)


def _compare(rows: pa.Table) -> pa.Table:
    """For every word of a task: how many near words it has there, and the most common one of them."""
    rows = rows.sort_by("unit")
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    unit, block, short, start = (rows.column(c).to_numpy() for c in ("unit", "block", "short", "start"))
    # the most common word first, of equally common ones the first in code point order
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    near_count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    edges = [0]
    while edges[-1] < len(words):
        size = max(map(len, words[edges[-1] : edges[-1] + TILE]))
        edges.append(min(len(words), edges[-1] + min(TILE, max(1, TILE_CHARS // size))))
    tiles = [slice(lo, hi) for lo, hi in zip(edges, edges[1:], strict=False)]

    def sides(tile: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points, length = _layout(words[tile])
        return points, _layout([w[::-1] for w in words[tile]])[0], length

    for i, left in enumerate(tiles):
        a, a_back, a_length = sides(left)
        for right in tiles[i:]:
            if unit[right.start] > unit[left.stop - 1]:
                break
            b, b_back, b_length = (a, a_back, a_length) if right == left else sides(right)
            least = np.minimum.outer(a_length, b_length)
            same = unit[left, None] == unit[right]
            same &= (block[left, None] != block[right]) | (block[left, None] == -1)
            same &= least == short[left, None]
            if right == left:
                same &= np.arange(len(a))[:, None] < np.arange(len(b))
            prefix = _shared(a, b, least)
            # a pair that shares its first half counts there, and only there
            same &= (prefix >= least // 2) == start[left, None]
            longest = np.maximum.outer(a_length, b_length)
            x, y = np.nonzero(same & (prefix + _shared(a_back, b_back, least) >= longest - 1))
            for word, other in ((x + left.start, y + right.start), (y + right.start, x + left.start)):
                np.add.at(near_count, word, 1)
                np.minimum.at(best, word, place[other])
    found = np.flatnonzero(near_count)
    near = order[best[found]]
    columns = [rows.column("word").take(found), pa.array(near_count[found]), rows.column("n").take(near), rows.column("word").take(near)]
    return pa.table(columns, ["word", "n_near", "near_n", "near"])


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` of every word with a near one: how many, and the most common one with its count.

    ``counts`` are distinct words with their counts (``word``, ``n``).  Of
    equally common near words the first in code point order is given.
    """
    rows = cut(_grouped(counts))
    parts = 1 + rows.count() // TASK_ROWS
    found = (
        rows.groupBy(F.pmod("unit", F.lit(parts)).alias("part"))
        .applyInArrow(_compare, "word string, n_near long, near_n long, near string")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("m"), "near"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.m")).alias("near_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for every word with a form (``word``, ``form``)."""
    steps = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = cut(steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if steps.filter("further is not null").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("further")


def spelling_variants(
    words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: float = RATIO
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every frequent word among ``words`` (``word``, a row for each occurrence).

    ``form`` is the most common near word if it occurs at least ``ratio``
    times as often, else null; ``root`` is the last word that is reached by
    going from form to form, the word itself if it has none.
    """
    counts = cut(word_counts(words, min_chars, min_count))
    common = F.col("near_n") >= ratio * F.col("n")
    found = cut(
        counts.join(near_words(counts), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("near")).alias("form"),
            F.when(common, F.col("near_n")).alias("form_n"),
        )
    )
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
