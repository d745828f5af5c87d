"""Find benchmark items inside documents: MinHash containment search by item size.

A test item of a few dozen words has a tiny Jaccard similarity to a long
document that quotes it, so whole-document MinHash misses it.  Here items are
partitioned by size (powers of two of their shingle count), and each
partition is searched in overlapping windows of matching length, which gives
every quoted item a window with a Jaccard similarity of at least a quarter.
The minima of ``HASHES`` hash functions over short blocks of a document are
combined into windows of every size, so a document is hashed once for all
partitions.  A window that shares a minimum with an item makes the pair a
candidate; it is kept when the document truly contains at least ``threshold``
of the item's distinct five-word shingles.  An item of fewer than five words
is found wherever a document has the same words in a row.

The items are the query set.  They are read in blocks of ``ITEM_BLOCK`` rows,
each sent to the tasks with the function, and the documents are scanned once
per block: no shuffle, and no bound on the number of items.

Null or empty texts, and texts without any word, match nothing.  Items with
equal texts or without an id are reported each; repeated document rows are
judged each alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkloom.llm.tokens import SHINGLE_WORDS, shingles, text_slices, words
from linkloom.sources.tables import read_table

HASHES = 24
ITEM_BLOCK = 20_000
_RNG = np.random.default_rng(5)
_MULTIPLY = _RNG.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ADD = _RNG.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_NONE = np.uint32(0xFFFFFFFF)


def _hash(low: np.ndarray, k: int) -> np.ndarray:
    return low * _MULTIPLY[k] + _ADD[k]


class ItemIndex:
    """Minima of each item under every hash function, by size partition."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids = pa.array(ids, pa.int64())
        self.sets: list[np.ndarray] = []
        parts: dict[int, list[int]] = {}
        short: dict[int, list[tuple[int, int]]] = {}
        minima = np.zeros((HASHES, len(ids)), np.uint32)
        for _, hi, data, offsets in text_slices(pa.array(texts, pa.string())):
            hashes, first = shingles(data, offsets)
            length = np.diff(words(data, offsets)[1])
            for i in range(len(offsets) - 1):
                own = hashes[first[i] : first[i + 1]]
                row = len(self.sets)
                self.sets.append(np.unique(own))
                if 0 < length[i] < SHINGLE_WORDS:
                    short.setdefault(int(length[i]), []).append((int(own[0]), row))
                elif len(own):
                    minima[:, row] = [_hash(own.astype(np.uint32), k).min() for k in range(HASHES)]
                    block = 1
                    while len(own) > 2 * block + 1:
                        block *= 2
                    parts.setdefault(block, []).append(row)
        self.short = {
            size: (np.array([h for h, _ in sorted(items)], np.uint64), [row for _, row in sorted(items)]) for size, items in short.items()
        }
        self.parts = {}
        for block, rows in sorted(parts.items()):
            order = [np.argsort(minima[k, rows], kind="stable") for k in range(HASHES)]
            values = [minima[k, rows][o] for k, o in enumerate(order)]
            seen = np.zeros((HASHES, 1 << 16), bool)
            for k in range(HASHES):
                seen[k, values[k] & 0xFFFF] = True
            self.parts[block] = (seen, values, [np.array(rows)[o] for o in order])

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct ``(text, item)`` rows of which a window shares a minimum with the item."""
        found = []
        low = hashes.astype(np.uint32)
        for k in range(HASHES if self.parts else 0):
            size, ends, minima = 1, first, _hash(low, k)
            for block, (seen, values, rows) in self.parts.items():
                if block > size:
                    # blocks start afresh with each text
                    step = block // size
                    count = -(-np.diff(ends) // step)
                    new = np.concatenate([[0], np.cumsum(count)])
                    at = np.repeat(ends[:-1] - new[:-1] * step, count) + np.arange(new[-1]) * step
                    minima = np.minimum.reduceat(minima, at) if len(at) else minima[:0]
                    size, ends = block, new
                window = minima.copy()
                text_end = np.repeat(ends[1:], np.diff(ends))
                for ahead in (1, 2):
                    inside = np.arange(len(minima) - ahead) + ahead < text_end[: max(0, len(minima) - ahead)]
                    window[: len(inside)] = np.minimum(
                        window[: len(inside)], np.where(inside, minima[ahead : ahead + len(inside)], _NONE)
                    )
                hit = np.flatnonzero(seen[k][window & 0xFFFF])
                lo, hi = (np.searchsorted(values[k], window[hit], side) for side in ("left", "right"))
                for h, a, b in zip(hit[hi > lo], lo[hi > lo], hi[hi > lo], strict=True):
                    text = np.searchsorted(ends, h, "right") - 1
                    found += [(text, r) for r in rows[k][a:b]]
        return np.unique(np.array(found, np.int64).reshape(-1, 2), axis=0)

    def matches(self, column: pa.Array, threshold: float) -> Iterator[tuple[int, int, float]]:
        """``(row, place of the item, containment)`` of every verified pair."""
        for lo, _, data, offsets in text_slices(column):
            for size, (values, items) in self.short.items():
                hashes, first = shingles(data, offsets, size)
                left, right = (np.searchsorted(values, hashes, side) for side in ("left", "right"))
                hit = np.flatnonzero(right > left)
                text = np.searchsorted(first, hit, "right") - 1
                for row, a, b in np.unique(np.stack([text, left[hit], right[hit]], axis=1), axis=0):
                    yield from ((lo + int(row), item, 1.0) for item in items[a:b])
            hashes, first = shingles(data, offsets)
            pairs = self.candidates(hashes, first)
            for text in np.unique(pairs[:, 0]):
                own = np.unique(hashes[first[text] : first[text + 1]])
                for item in pairs[pairs[:, 0] == text, 1]:
                    wanted = self.sets[item]
                    at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                    share = float(np.mean(own[at] == wanted))
                    if share >= threshold:
                        yield lo + int(text), int(item), share


def _item_blocks(items: DataFrame, block: int) -> Iterator[ItemIndex]:
    ids: list[int] = []
    texts: list[str | None] = []
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == block:
            yield ItemIndex(ids, texts)
            ids, texts = [], []
    if ids:
        yield ItemIndex(ids, texts)


def contaminations(docs: DataFrame, items: DataFrame, threshold: float = 0.8, block: int = ITEM_BLOCK) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every benchmark item a document contains.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id``
    and ``text``; other columns are ignored.
    """
    schema = docs.select("doc_id").schema.add("item_id", "long").add("containment", "double")

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.matches(batch.column(1), threshold))
                if found:
                    row, item, share = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), index.ids.take(pa.array(item)), pa.array(share)],
                        ["doc_id", "item_id", "containment"],
                    )

        return run

    out = docs.sparkSession.createDataFrame([], schema)
    for index in _item_blocks(items, block):
        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(search(index), schema))
    return out


def without_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, block: int = ITEM_BLOCK
) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text contains no benchmark item."""

    def clean(index: ItemIndex, column: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _, _ in index.matches(batch.column(column), threshold)]] = False
                yield batch.filter(pa.array(keep))

        return run

    for index in _item_blocks(items, block):
        docs = docs.mapInArrow(clean(index, docs.columns.index("text")), docs.schema)
    return docs


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in a document of the corpus, with the share of it the document contains."""
    return contaminations(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
