"""Groups of similar records out of hash bands, without pairing up whole bands.

Records that share a band value are probably similar.  A value shared by
thousands of records (a text with thousands of edited copies) would give
millions of pairs, so groups are found in two passes:

1. Each record carries a small parity sketch (see ``tokens``), which rules out
   most unlike pairs and ranks the others.  The texts of a record are compared
   with those of the ``NEAREST`` records of its band whose sketches are closest
   and of the one that most others could match.  Bands of more than ``PART``
   members are cut into parts that share a few leaders.
2. Linked records form groups.  Two records of one group need no comparison
   any more, which settles nearly all bands.  In a band where a record could
   match more than it was compared with, all members outside the largest
   group are compared with all others, block by block and with each text sent
   once per block.

So every two records that share a band end up in one group, are compared, or
are certainly less similar than the threshold.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.tokens import similarities
from linkloom.operators.components import linked_components
from linkloom.operators.steps import cut

#: Sets of at most this many keys are sent to every task; larger ones are joined by a shuffle.
BROADCAST_KEYS = 2_000_000
#: Partners of each record and band in the first pass.
NEAREST = 4
#: Members of a band compared with each other at once, and leaders of a larger band that all its parts share.
PART, LEADERS = 1_000, 16
#: Bytes of text in one block of the second pass, unless a single text is longer.
PART_BYTES = 16 << 20
#: Members handed to Python at once in the first pass.
BUCKET = 100_000
#: Sketches compared at once, and features multiplied at once.
_CELLS, _FEATURES = 1 << 20, 1 << 12

#: Cuts a column of texts into runs: first row, row after the last, and ``(terms, weights, offsets)``; see ``tokens``.
Weigh = Callable[..., Iterator[tuple[int, int, tuple[np.ndarray, np.ndarray, np.ndarray]]]]


def few(keys: DataFrame) -> DataFrame:
    """``keys`` for the smaller side of a join: sent to every task if there are few."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _nearest(most: int, threshold: float) -> Callable[[pa.Table], pa.Table]:
    """For each member of a piece the ``most`` closest ones it could match, and whether there are more.

    Every term in which two sets differ weighs at least as much as the bits it
    changes, and a Jaccard similarity bounds the weight of the differing terms.
    """
    share = (1 - threshold) / (1 + threshold) * (1 + 1e-5)
    never = np.iinfo(np.int32).max

    def run(members: pa.Table) -> pa.Table:
        piece, ids, band, weight = (members.column(c).to_numpy() for c in ("piece", "id", "band", "weight"))
        bits = members.column("bits").combine_chunks().flatten().to_numpy().reshape(len(members), -1).view(np.uint64)
        order = np.argsort(piece, kind="stable")
        start = np.flatnonzero(np.append(True, np.diff(piece[order]) != 0))
        size = np.diff(np.append(start, len(order)))
        found = []
        for n in np.unique(size[size > 1]):
            alike = start[size == n]
            step = max(1, _CELLS // (n * n))
            for lo in range(0, len(alike), step):
                at = order[alike[lo : lo + step, None] + np.arange(n)]
                x, y = at[:, :, None], at[:, None, :]
                differing = sum(np.bitwise_count(word[x] ^ word[y]).astype(np.int32) for word in bits.T)
                possible = (differing <= (weight[x] + weight[y]) * share + 1e-3) & (ids[x] != ids[y])
                more = possible.sum(axis=2) > most
                if n > most:
                    central = possible.sum(axis=1).argmax(axis=1)
                    rank = np.where(possible, differing + 1, never)
                    which = np.arange(len(at))
                    rank[which, :, central] = np.where(possible[which, :, central], 0, never)
                    chosen = np.zeros_like(possible)
                    np.put_along_axis(chosen, np.argpartition(rank, most - 1, axis=2)[:, :, :most], True, axis=2)
                    possible &= chosen
                i, j, k = np.nonzero(possible)
                left, right = at[i, j], at[i, k]
                found.append((np.minimum(ids[left], ids[right]), np.maximum(ids[left], ids[right]), band[left], more[i, j]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, t) for t in (int, int, int, bool)]
        return pa.Table.from_arrays([pa.array(c) for c in columns], ["id", "other", "band", "more"])

    return run


def _candidates(members: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(id, other, band, more)`` to compare first, and the bands too large for one piece."""
    bands = cut(members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"))
    shared = members.join(few(bands), "band")
    parts = F.ceil(F.col("size") / PART)
    leads = F.pmod(F.xxhash64("id", "band"), "size") < LEADERS
    part = F.when((parts > 1) & leads, F.sequence(F.lit(1), parts)).otherwise(F.array(F.pmod("id", parts) + 1))
    buckets = 1 + (bands.agg(F.sum("size")).first()[0] or 0) // BUCKET
    pieces = (
        shared.select("id", "weight", "bits", "band", F.explode(part).alias("part"))
        .withColumn("piece", F.xxhash64("band", "part"))
        .select(F.pmod("piece", F.lit(buckets)).alias("bucket"), "piece", "id", "band", F.col("weight").cast("double"), "bits")
    )
    found = pieces.groupBy("bucket").applyInArrow(_nearest(NEAREST, threshold), "id long, other long, band long, more boolean")
    return cut(found), bands.filter(F.col("size") > PART)


def _similar(weigh: Weigh, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs ``(a, b, text of a, text of b)`` that are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, left in weigh(batch.column(2)):
                _, _, right = next(weigh(batch.column(3).slice(lo, hi - lo), sys.maxsize))
                near = similarities(left, right) >= threshold
                yield batch.select([0, 1]).slice(lo, hi - lo).filter(pa.array(near))

    return run


def _features(term: np.ndarray, weight: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted sets as plain ones: ``(text, feature)`` pairs and each feature's weight.

    A term is one feature for every weight it has anywhere; a text has those
    up to its own.  So the features two texts share weigh as much as the
    smaller weights of their common terms.
    """
    order = np.lexsort((weight, term))
    term, weight, text = term[order], weight[order], text[order]
    new_term = np.append(True, term[1:] != term[:-1])
    new = new_term | np.append(True, weight[1:] != weight[:-1])
    feature = np.cumsum(new) - 1
    base = feature[np.maximum.accumulate(np.where(new_term, np.arange(len(term)), 0))]
    value = weight[new]
    step = np.where(new_term[new], value, value - np.append(0, value[:-1]))
    count = feature - base + 1
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(text, count), np.repeat(base, count) + nth, step


def _linked_in_block(weigh: Weigh, threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Compare all members of a block that seek with all that are sought; links ``(src, dst)`` that join what is similar."""

    def run(members: pa.Table) -> pa.Table:
        seeks = members.column("seeks").to_numpy()
        parts = [(lo, *sets) for lo, _, sets in weigh(members.column("text").combine_chunks())]
        text = np.concatenate([lo + np.repeat(np.arange(len(first) - 1), np.diff(first)) for lo, _, _, first in parts])
        term, weight = (np.concatenate([part[i] for part in parts]) for i in (1, 2))
        total = np.bincount(text, weight, len(members))
        place = np.where(seeks, np.cumsum(seeks), np.cumsum(~seeks)) - 1
        common = np.zeros((seeks.sum(), (~seeks).sum()), np.float32)
        if common.size and len(term):
            text, feature, value = _features(term, weight.astype(np.float64), text)
            on_both = np.logical_and(*(np.bincount(feature[side], minlength=len(value)) > 0 for side in (seeks[text], ~seeks[text])))
            column = np.cumsum(on_both) - 1
            keep = on_both[feature]
            text, feature = text[keep], feature[keep]
            order = np.argsort(feature, kind="stable")
            text, feature = text[order], feature[order]
            for lo in range(0, int(on_both.sum()), _FEATURES):
                a, b = np.searchsorted(column[feature], [lo, lo + _FEATURES])
                who, what = text[a:b], feature[a:b]
                left, right = (np.zeros((n, _FEATURES), np.float32) for n in common.shape)
                x = seeks[who]
                left[place[who[x]], column[what[x]] - lo] = 1
                right[place[who[~x]], column[what[~x]] - lo] = value[what[~x]]
                common += left @ right.T
        union = total[seeks][:, None] + total[~seeks] - common
        # single precision may be off in the last digits, which must not decide
        near = (common >= threshold * union * (1 - 1e-6)) & (union > 0)
        src, dst = (np.flatnonzero(side)[i] for side, i in zip((seeks, ~seeks), np.nonzero(near), strict=True))
        label = np.arange(len(members))
        while (label[src] != label[dst]).any():
            low = np.minimum(label[src], label[dst])
            np.minimum.at(label, src, low)
            np.minimum.at(label, dst, low)
        node = members.column("node").combine_chunks()
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.Table.from_arrays([node.take(pa.array(moved)), node.take(pa.array(label[moved]))], ["src", "dst"])

    return run


def _blocks(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Those outside the largest group of their band (``seeks``) and all its members, dealt so that each meets each in one block."""
    group = groups.select(F.xxhash64("node").alias("id"), F.xxhash64("component").alias("group")).dropDuplicates(["id"])
    size = texts.select(F.xxhash64("node").alias("id"), "node", F.octet_length("text").alias("bytes"))
    grouped = cut(members.join(group, "id", "left").withColumn("group", F.coalesce("group", "id")).join(size, "id"))

    def parts(n: str, bytes: str):
        return F.greatest(F.ceil(F.expr(n) / PART), F.ceil(F.expr(bytes) / PART_BYTES))

    bands = (
        grouped.groupBy("band", "group")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
        .groupBy("band")
        .agg(F.max(F.struct("n", "group", "bytes")).alias("main"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
        .filter("n > main.n")
        .select(
            "band",
            F.col("main.group").alias("main"),
            parts("n - main.n", "bytes - main.bytes").alias("rows"),
            parts("n", "bytes").alias("columns"),
        )
    )
    placed = grouped.join(bands, "band")

    def side(these: DataFrame, own: str, other: str, seeks: bool) -> DataFrame:
        dealt = these.withColumns({own: F.pmod("id", own), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))})
        return dealt.select(F.xxhash64("band", "rows", "columns").alias("block"), "node", F.lit(seeks).alias("seeks"))

    both = side(placed.filter("group != main"), "rows", "columns", True).unionByName(side(placed, "columns", "rows", False))
    return both.join(texts, "node")


def similar_groups(banded: DataFrame, rows: DataFrame, weigh: Weigh, threshold: float) -> DataFrame:
    """``(node, component)`` of every record similar to another one, directly or through others.

    ``banded`` has one row per record: ``node`` (a unique digest), ``bands``
    (array of band hashes), ``weight`` (of all its terms) and ``bits`` (its
    parity sketch as an array of numbers).  ``rows`` has each ``node`` with
    its ``text``, repeated or not, and ``weigh`` makes weighted sets of texts.
    Bands are matched on a short hash of the node; should two nodes share it,
    both are compared.
    """
    short = F.xxhash64("node").alias("id")
    nodes = banded.select(short, "node")
    members = banded.select(short, "weight", "bits", F.explode("bands").alias("band"))
    found, large = _candidates(members, threshold)
    named = cut(
        found.select("id", "other")
        .distinct()
        .join(nodes.withColumnRenamed("node", "a"), "id")
        .select("a", F.col("other").alias("id"))
        .join(nodes.withColumnRenamed("node", "b"), "id")
        .select("a", "b")
    )
    texts = cut(_texts_of(rows, named.selectExpr("stack(2, a, b) as (node)")))
    links = cut(
        named.join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_similar(weigh, threshold), "src binary, dst binary")
    )
    groups = linked_components(links).toDF("node", "component")
    unsettled = cut(found.filter("more").select("band").union(large.select("band")).distinct())
    if unsettled.isEmpty():
        return groups
    rest = cut(members.select("id", "band").join(few(unsettled), "band", "left_semi"))
    texts = cut(_texts_of(rows, rest.join(nodes, "id").select("node")))
    links = cut(
        _blocks(rest, groups, texts).groupBy("block").applyInArrow(_linked_in_block(weigh, threshold), "src binary, dst binary")
    )
    if links.isEmpty():
        return groups
    return linked_components(links.union(groups)).toDF("node", "component")


def _texts_of(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, text)`` once for each of ``nodes``, repeated or not."""
    return rows.select("node", "text").join(few(cut(nodes.distinct())), "node", "left_semi").dropDuplicates(["node"])
