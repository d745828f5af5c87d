"""Mine hard negatives: rows of another label that score almost as high as a positive.

A row's score for an anchor is the inner product of their vectors, whose
components are first rounded down to multiples of ``1 / SCALE``; scores are
therefore exact integers (up to 2**46).  The positives of an anchor are the
``POSITIVES`` rows of its own label with the highest scores.  For each of them
the ``NEGATIVES`` best rows of other labels are returned whose scores lie
between ``NEARNESS`` percent of the positive's score and the score itself.

1. All rows are packed into R-trees of about ``TREE_ROWS`` rows by
   sort-tile-recursive packing: Spark sorts them into slabs by the first
   coordinate, and each task tiles its slab by the coordinates that vary most.
   A node keeps the bounding box of its rows.  The box gives an interval for
   every coordinate's part of an inner product, and their sum one for the score.
2. Anchors meet every tree in blocks of about ``ANCHOR_ROWS``.  A tree is
   searched from the node that promises most.  Nodes whose interval lies
   outside the wanted scores, or strictly below the last row of a full result,
   are left out.  Positives are searched first, then the rows near them.
3. The best rows of all trees are merged for each anchor.

Higher scores come first, ties by smaller ``vec_id``.  Rows with a null
``vec_id``, ``label`` or vector, an empty vector, or a null or non-finite
component take no part; vectors of different length have no score.  Of several
rows with one ``vec_id`` the least by label and vector counts.  An empty table
gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.steps import cut

SCALE, POSITIVES, NEGATIVES, NEARNESS = 256, 5, 5, 80
TREE_ROWS, ANCHOR_ROWS = 8_192, 1_024
#: Rows of a leaf, children of a node, and coordinates by which a slab is tiled.
LEAF, FANOUT, AXES = 64, 8, 3


def tiled(vectors: np.ndarray) -> np.ndarray:
    """Order in which every ``LEAF`` rows lie close together: cut into slabs along one coordinate after the other."""
    axes = np.argsort(-vectors.std(axis=0), kind="stable")[:AXES]
    parts = [np.arange(len(vectors))]
    for k, axis in enumerate(axes):
        leaves = -(-len(parts[0]) // LEAF)
        slabs = int(np.ceil(leaves ** (1 / (len(axes) - k))))
        size = -(-leaves // slabs) * LEAF
        sorted_parts = [part[np.argsort(vectors[part, axis], kind="stable")] for part in parts]
        parts = [part[lo : lo + size] for part in sorted_parts for lo in range(0, len(part), size)]
    return np.concatenate(parts)


class Tree:
    """Packed R-tree over ``vectors`` in their order: boxes of every ``LEAF`` rows, then of every ``FANOUT`` boxes."""

    def __init__(self, vectors: np.ndarray):
        low = high = self.vectors = vectors
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        size = LEAF
        while len(low) > 1 or not self.levels:
            starts = np.arange(0, len(low), size)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))
            size = FANOUT

    def best_first(self, anchor: np.ndarray, wanted: Callable[[float, float], bool]) -> Iterator[slice]:
        """Rows of the leaves whose scores may matter, the most promising leaf first.

        ``wanted`` is given the least and the highest score a box allows, and
        asked again when its turn comes.
        """
        rising, falling = np.maximum(anchor, 0), np.minimum(anchor, 0)
        queue = [(-np.inf, -np.inf, len(self.levels), 0)]
        while queue:
            highest, least, level, node = heapq.heappop(queue)
            if not wanted(least, -highest):
                continue
            if level == 0:
                yield slice(node * LEAF, (node + 1) * LEAF)
                continue
            first = node * FANOUT
            low, high = (side[first : first + FANOUT] for side in self.levels[level - 1])
            bounds = zip((low @ rising + high @ falling).tolist(), (high @ rising + low @ falling).tolist(), strict=True)
            for child, (least, highest) in enumerate(bounds, first):
                heapq.heappush(queue, (-highest, least, level - 1, child))


def best_rows(
    tree: Tree, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, tops: list[float], nearness: float, most: int
) -> list[list[tuple[float, int]]]:
    """For each of ``tops`` the ``most`` best ``(score, -id)`` among allowed rows that score ``nearness`` to 100 percent of it.

    A top of infinity takes all scores.
    """
    least = [-np.inf if top == np.inf else nearness * top for top in tops]
    best: list[list[tuple[float, int]]] = [[] for _ in tops]  # heaps with the last row at their head

    def wanted(low: float, high: float) -> bool:
        return any(
            low <= top and 100 * high >= bottom and (len(rows) < most or high >= rows[0][0])
            for top, bottom, rows in zip(tops, least, best, strict=True)
        )

    for leaf in tree.best_first(anchor, wanted):
        scores = tree.vectors[leaf] @ anchor
        for top, bottom, rows in zip(tops, least, best, strict=True):
            fits = allowed[leaf] & (scores <= top) & (100 * scores >= bottom)
            if len(rows) == most:
                fits &= scores >= rows[0][0]
            for row in zip(scores[fits].tolist(), (-ids[leaf][fits]).tolist(), strict=True):
                if len(rows) < most:
                    heapq.heappush(rows, row)
                else:
                    heapq.heappushpop(rows, row)
    return best


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _trees(rows: DataFrame, number: int) -> DataFrame:
    """``rows`` packed into trees: one row ``(tree, length, ids, labels, vectors)`` for each slab and length of vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab = pa.Table.from_batches(batches, schema)
        for length in slab.column("length").unique().to_pylist():
            own = slab.filter(pc.equal(slab.column("length"), length))
            vectors = _matrix(own.column("vector"), own.num_rows)
            order = tiled(vectors)
            columns = [own.column(c).to_numpy()[order].tobytes() for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_pylist([{"length": length} | dict(zip(names, [*columns, vectors[order].tobytes()], strict=True))])

    names = ["ids", "labels", "vectors"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float64())]
    schema = pa.schema(list(zip(["length", "vec_id", "label", "vector"], types, strict=True)))
    # ids split slabs of equal coordinates
    slabs = rows.select(schema.names).repartitionByRange(number, "length", F.col("vector")[0], "vec_id")
    packed = slabs.mapInArrow(pack, "length long, ids binary, labels binary, vectors binary")
    return cut(packed.withColumn("tree", F.spark_partition_id()))


def _search(anchors: DataFrame, trees: DataFrame, blocks: int, same_label: bool, nearness: float, most: int) -> DataFrame:
    """``(anchor_id, top, vec_id, score)``: the ``most`` best rows for each of the ``tops`` of every anchor."""

    def search(block: pa.Table, tree_row: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and tree_row.num_rows:
            ids, labels = (np.frombuffer(tree_row.column(c)[0].as_py(), np.int64) for c in ("ids", "labels"))
            tree = Tree(np.frombuffer(tree_row.column("vectors")[0].as_py()).reshape(len(ids), -1))
            anchors = (block.column(c).to_pylist() for c in ("vec_id", "label", "tops"))
            for vec_id, label, tops, vector in zip(*anchors, _matrix(block.column("vector"), block.num_rows), strict=True):
                allowed = (labels == label) & (ids != vec_id) if same_label else labels != label
                for top, rows in zip(tops, best_rows(tree, ids, allowed, vector, tops, nearness, most), strict=True):
                    found += [(vec_id, top, -row, score) for score, row in rows]
        columns = list(zip(*found, strict=True)) or [[]] * 4
        types = [pa.int64(), pa.float64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor_id", "top", "vec_id", "score"])

    key = ["tree", "length", "block"]
    number = trees.agg(F.max("tree")).first()[0] or 0
    queries = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(number))).alias("tree"),
        "length",
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        "vec_id", "label", "vector", "tops",
    )
    searched = trees.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = queries.groupBy(key).cogroup(searched.groupBy(key)).applyInArrow(search, "anchor_id long, top double, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("anchor_id", "top").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= most)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    nearness: float = NEARNESS,
    scale: int = SCALE,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every anchor and positive.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor``
    is a condition on ``vec_id``.  Positives without a negative have no row.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = cut(
        embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
        .groupBy("vec_id")
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
        .select("vec_id", "row.*", F.size("row.vector").cast("long").alias("length"))
    )
    trees = _trees(rows, 1 + rows.count() // TREE_ROWS)
    anchors = cut(rows.filter(is_anchor))
    blocks = 1 + anchors.count() // ANCHOR_ROWS
    all_scores = anchors.withColumn("tops", F.array(F.lit(float("inf"))))
    near = cut(_search(all_scores, trees, blocks, True, 0, positives).drop("top", "rank").withColumnRenamed("vec_id", "positive_id"))
    tops = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("tops"))
    far = _search(anchors.join(tops, "vec_id"), trees, blocks, False, nearness, negatives)
    far = far.select("anchor_id", F.col("top").alias("score"), "rank", "vec_id", F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "score"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("score").cast("long").alias("positive_score"),
        F.col("negative_score").cast("long").alias("negative_score"),
    )
