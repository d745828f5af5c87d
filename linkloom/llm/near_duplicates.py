"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

Every document is a weighted set of five-word shingles.  A shingle's weight is
its count in the text times an inverse document frequency between 1 (in every
document) and 2 (in one of ``RARE`` documents or fewer), so shared boilerplate
counts less than the text around it, alike in corpora of every size.

1. Document frequencies are counted exactly for every shingle whose weight
   depends on them.  Their number is bounded by the length of an average
   document, so they are sent to every task.
2. Improved consistent weighted sampling (Ioffe, 2010) draws ``SAMPLES``
   samples per document; two documents agree on a sample with a probability
   equal to their weighted Jaccard similarity.  Its gamma variables come from
   tables indexed by hash bits.
3. Samples are grouped into bands; documents sharing a band become candidates
   (see ``clusters``), and a pair is linked when its weighted Jaccard
   similarity, computed from both whole texts, is at least ``threshold``.
4. Linked documents form groups by connected components.

Documents with equal texts are one record throughout, so a text copied a
million times costs one comparison.  A null text counts as an empty one;
texts without words are grouped only with equal texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.clusters import similar_groups
from linkloom.llm.tokens import SLICE_BYTES, mix, parities, shingles, terms, text_slices
from linkloom.operators.steps import cut
from linkloom.sources.tables import read_table

THRESHOLD = 0.8
BANDS, ROWS = 12, 5
SAMPLES = BANDS * ROWS
#: A shingle in one of so many rows or fewer has the full weight.
RARE = 1000
#: Shingles summarised at once, and summaries merged at once.
RUN_TERMS, MERGED_RUNS = 4 << 20, 8
#: Length of the sketches by which most unlike pairs are told apart before their texts are compared.
BITS = 512
_SUMMARY = pa.schema([("terms", pa.binary()), ("counts", pa.binary())])
#: Terms handled at once, so that the arrays of one sample stay in the cache.
_BLOCK = 1 << 14

_RNG = np.random.default_rng(3)
_GAMMA = _RNG.gamma(2.0, 1.0, 1 << 16).astype(np.float32)
_LOG_GAMMA = np.log(_RNG.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)
_UNIFORM = _RNG.random(1 << 16).astype(np.float32)
_SEEDS = _RNG.integers(1, 1 << 63, SAMPLES, dtype=np.uint64)

Batches = Iterator[pa.RecordBatch]


class Frequencies:
    """In how many rows each common shingle is: ``terms`` in ascending order, ``seen`` for each, and the number of all rows."""

    def __init__(self, terms: np.ndarray, seen: np.ndarray, rows: int):
        self.terms, self.seen, self.rows = terms, seen, rows
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._slot(terms)] = True

    @staticmethod
    def _slot(terms: np.ndarray) -> np.ndarray:
        return (terms & np.uint64((1 << 22) - 1)).astype(np.int64)

    def find(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``term`` are among the common shingles, and their places there."""
        at = np.flatnonzero(self.maybe[self._slot(term)])
        place = np.searchsorted(self.terms, term[at])
        found = self.terms[np.minimum(place, len(self.terms) - 1)] == term[at] if len(at) else at
        return (at[found], place[found]) if len(at) else (at, at)

    def idf(self, term: np.ndarray) -> np.ndarray:
        """Weight of each shingle: 1 if it is in every row, 2 if in one of ``RARE`` rows or fewer."""
        out = np.full(len(term), 2.0)
        at, place = self.find(term)
        out[at] = 1 + np.minimum(1, np.log(self.rows / self.seen[place]) / np.log(max(2, min(self.rows, RARE))))
        return out


def _most_frequent(terms: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms with their summed counts; if there are more than ``most``, all counts are lowered until they fit.

    However often counts are summed and lowered on the way, a term that
    occurs more often than all occurrences divided by ``most`` is left.
    """
    order = np.argsort(terms, kind="stable")
    terms, counts = terms[order], counts[order]
    new = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.zeros(0, np.int64)
    terms, counts = terms[new], np.add.reduceat(counts, new) if len(new) else counts
    if len(terms) > most:
        counts = counts - np.partition(counts, -most - 1)[-most - 1]
        terms, counts = terms[counts > 0], counts[counts > 0]
    return terms, counts


def _summary(terms: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"terms": [terms.tobytes()], "counts": [counts.tobytes()]}, _SUMMARY)


def _summarised(most: int) -> Callable[[Batches], Batches]:
    """The most frequent shingles of every run of texts, in how many of them each is."""

    def run(batches: Batches) -> Batches:
        waiting, size = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                waiting.append(terms(*shingles(data, offsets))[0])
                size += len(waiting[-1])
                if size >= RUN_TERMS:
                    found = np.concatenate(waiting)
                    yield _summary(*_most_frequent(found, np.ones(len(found), np.int64), most))
                    waiting, size = [], 0
        if size:
            found = np.concatenate(waiting)
            yield _summary(*_most_frequent(found, np.ones(len(found), np.int64), most))

    return run


def _merged(most: int) -> Callable[[pa.Table], pa.Table]:
    def run(summaries: pa.Table) -> pa.Table:
        found, counts = (np.frombuffer(b"".join(summaries.column(c).to_pylist()), t) for c, t in (("terms", np.uint64), ("counts", np.int64)))
        return pa.Table.from_batches([_summary(*_most_frequent(found, counts, most))])

    return run


def _counted(common: Frequencies) -> Callable[[Batches], Batches]:
    """``(place, seen)``: in how many texts of a task each of the common shingles is."""

    def run(batches: Batches) -> Batches:
        seen = np.zeros(len(common.terms), np.int64)
        for batch in batches:
            slices = text_slices(batch.column(0))
            found = [common.find(terms(*shingles(data, offsets))[0])[1] for _, _, data, offsets in slices]
            seen += np.bincount(np.concatenate([*found, np.zeros(0, np.int64)]), minlength=len(seen))
        place = np.flatnonzero(seen)
        for lo in range(0, len(place), 1 << 16):
            part = place[lo : lo + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(seen[part])], ["place", "seen"])

    return run


def shingle_frequencies(docs: DataFrame) -> Frequencies:
    """Exact document frequencies of all shingles that are in more than one of ``RARE`` rows of ``docs`` (``text``).

    Two passes and no shuffle of all shingles: summaries of runs of texts are
    merged into a list that holds every such shingle, then these are counted.
    The list has at most ``RARE`` times the shingles of an average row.
    """
    size = docs.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    rows = max(1, size["rows"])
    # a word takes two bytes with the space after it
    most = RARE * (1 + ((size["bytes"] or 0) + rows) // (2 * rows))
    texts = docs.select("text")
    summaries = cut(texts.mapInArrow(_summarised(most), "terms binary, counts binary"))
    while (left := summaries.count()) > 1:
        group = F.pmod(F.xxhash64("terms"), F.lit(-(-left // MERGED_RUNS)))
        summaries = cut(summaries.groupBy(group.alias("group")).applyInArrow(_merged(most), "terms binary, counts binary"))
    found = np.frombuffer(b"".join(bytes(r.terms) for r in summaries.collect()), np.uint64)
    counted = texts.mapInArrow(_counted(Frequencies(found, found, rows)), "place long, seen long")
    table = counted.groupBy("place").agg(F.sum("seen").alias("seen")).filter(F.col("seen") * RARE >= rows).orderBy("place").toArrow()
    return Frequencies(found[table.column("place").to_numpy()], table.column("seen").to_numpy(), rows)


def _weighted(column: pa.Array, frequencies: Frequencies, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, tuple]]:
    """First row, row after the last, and ``(terms, weights, offsets)`` of runs of texts."""
    for lo, hi, data, offsets in text_slices(column, limit):
        term, count, first = terms(*shingles(data, offsets))
        yield lo, hi, (term, (count * frequencies.idf(term)).astype(np.float32), first)


def weighted_samples(term: np.ndarray, weight: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row per text of ``SAMPLES`` values; equal values mean equal samples.

    The smallest ``ln a`` of a text identifies the sampled shingle and
    weight level, because it is a function of both.
    """
    filled = np.flatnonzero(np.diff(first))
    out = np.full((len(first) - 1, SAMPLES), np.inf, np.float32)
    log_weight = np.log(weight)
    for lo in range(0, len(term), _BLOCK):
        hi = min(lo + _BLOCK, len(term))
        a, b = np.searchsorted(first[filled], lo, "right") - 1, np.searchsorted(first[filled], hi, "left")
        texts = filled[a:b]
        starts = np.maximum(first[texts] - lo, 0)
        own, level = term[lo:hi], log_weight[lo:hi]
        for k in range(SAMPLES):
            z = (own ^ _SEEDS[k]) * np.uint64(0xBF58476D1CE4E5B9)
            z ^= z >> np.uint64(29)
            z *= np.uint64(0x94D049BB133111EB)
            bits = z.view(np.uint16).reshape(-1, 4)
            r, shift = _GAMMA[bits[:, 3]], _UNIFORM[bits[:, 2]]
            step = np.floor(level / r + shift)
            value = _LOG_GAMMA[bits[:, 1] ^ bits[:, 3]] - r * (step - shift + np.float32(1))
            out[texts, k] = np.minimum(out[texts, k], np.minimum.reduceat(value, starts))
    return out


def _bands(samples: np.ndarray) -> np.ndarray:
    key = np.zeros((len(samples), BANDS), np.uint64)
    parts = samples.view(np.uint32).reshape(len(samples), BANDS, ROWS).astype(np.uint64)
    for r in range(ROWS):
        key = mix(key * np.uint64(31) + parts[:, :, r] + np.arange(BANDS, dtype=np.uint64))
    return key.view(np.int64)


def _sketch(frequencies: Broadcast) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for lo, hi, (term, weight, first) in _weighted(batch.column(1), frequencies.value):
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                total = np.add.reduceat(weight, first[full], dtype=np.float64)
                bits = parities(term, first, BITS, weight >= 2)[full]
                bands = _bands(weighted_samples(term, weight, first)[full])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo).take(pa.array(full)),
                        pa.array(total),
                        *(pa.array(list(rows), pa.list_(pa.int64())) for rows in (bands, bits)),
                    ],
                    ["node", "weight", "bands", "bits"],
                )

    return run


def _weigh(frequencies: Broadcast) -> Callable[..., Iterator[tuple[int, int, tuple]]]:
    return lambda column, limit=SLICE_BYTES: _weighted(column, frequencies.value, limit)


def _fingerprint(text: str = "text"):
    return F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("node")


def text_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(node, component)`` for every text with a near-duplicate: MD5 digests of the text and of its group."""
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs))
    texts = docs.select(_fingerprint(), "text")
    sketched = texts.mapInArrow(_sketch(frequencies), "node binary, weight double, bands array<long>, bits array<long>")
    banded = cut(sketched.dropDuplicates(["node"]))
    return similar_groups(banded, texts, _weigh(frequencies), threshold)


def near_duplicate_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, group_id, kept)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``group_id`` is the smallest ``doc_id`` of the documents with an equal or
    similar text, directly or through others; ``kept`` marks that document.
    """
    ids = cut(docs.select("doc_id", _fingerprint()))
    group = F.coalesce("component", "node").alias("component")
    grouped = ids.join(text_groups(docs, threshold), "node", "left").select("doc_id", group)
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("group_id"))
    return grouped.join(first, "component").select(
        "doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of each group of equal or similar texts, all columns unchanged: the one with the smallest ``doc_id``.

    Among rows of a group with the same ``doc_id`` and text, any one stays.
    """
    ids = docs.select("doc_id", _fingerprint())
    group = F.coalesce("component", "node").alias("component")
    chosen = (
        ids.join(text_groups(docs, threshold), "node", "left")
        .select(group, F.struct("doc_id", "node").alias("row"))
        .groupBy("component")
        .agg(F.min("row").alias("row"))
        .select(F.xxhash64("row.doc_id").alias("id_hash"), "row.node")
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("id_hash"), _fingerprint())
    return rows.join(chosen, ["id_hash", "node"], "left_semi").dropDuplicates(["id_hash", "node"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus, and the document kept of each group."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
