"""Quality classifier: a small byte-level convolutional network in numpy.

A text is cut into segments of ``SEGMENT`` bytes that together cover all of
it; two neighbouring segments form a chunk, so chunks overlap by half.
``FILTERS`` learned filters of ``WIDTH`` bytes slide over every chunk, each
filter keeps its strongest response (max-pooling), a small hidden layer turns
the responses into the chunk's log-odds, and the mean over all chunks gives
the document's probability of good quality.  Nothing but the bytes of the
text enters the score.  A null or empty text is one chunk of padding and gets
a score like any other.

The network is fitted on the driver with Adam, on a bounded sample: at most
``LABELLED_DOCS`` labelled documents of each class and ``DOC_CHUNKS`` chunks
of each, spread evenly over the text.  Every chunk is learned from twice,
whole and cut short at random, so that short texts are judged by what they say
rather than by how little it is.  Errors are weighted so that the
classes count as they occur in all training labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.tokens import text_slices
from linkloom.sources.tables import read_table

SEGMENT, WIDTH, FILTERS, HIDDEN = 256, 5, 32, 16
LABELLED_DOCS, DOC_CHUNKS = 1500, 3
GOOD = 0.7
_BLOCK = 128


class Network:
    """Filter weights by byte position and value, and the two dense layers."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)).astype(np.float32),
            "hidden_bias": np.zeros(HIDDEN, np.float32),
            "out": rng.normal(0, HIDDEN**-0.5, HIDDEN).astype(np.float32),
            "out_bias": np.zeros(1, np.float32),
        }

    def respond(self, rows: np.ndarray) -> np.ndarray:
        """Responses ``(row, position, filter)`` to rows of bytes."""
        filters = self.weights["filters"]
        n = rows.shape[1] - WIDTH + 1
        total = filters[0][rows[:, :n]]
        for j in range(1, WIDTH):
            total += filters[j][rows[:, j : j + n]]
        return total

    def judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of chunks from their strongest responses, with both layers' activations."""
        w = self.weights
        active = np.maximum(pooled + w["bias"], 0)
        hidden = np.maximum(active @ w["hidden"] + w["hidden_bias"], 0)
        return hidden @ w["out"] + w["out_bias"][0], active, hidden

    def fit(self, chunks: np.ndarray, labels: np.ndarray, weights: np.ndarray, epochs: int = 6, batch: int = 64) -> None:
        """Adam on the weighted log loss; ``chunks`` are rows of bytes, zero-padded."""
        w, rng = self.weights, np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in w.items()}
        square = {k: np.zeros_like(v) for k, v in w.items()}
        steps = epochs * -(-len(chunks) // batch)
        t = 0
        for _ in range(epochs):
            order = rng.permutation(len(chunks))
            for lo in range(0, len(chunks), batch):
                pick = order[lo : lo + batch]
                rows = chunks[pick]
                response = self.respond(rows)
                at = response.argmax(axis=1)
                pooled = np.take_along_axis(response, at[:, None], 1)[:, 0]
                odds, active, hidden = self.judge(pooled)
                error = ((1 / (1 + np.exp(-odds)) - labels[pick]) * weights[pick] / len(pick)).astype(np.float32)
                to_hidden = np.outer(error, w["out"]) * (hidden > 0)
                to_pooled = (to_hidden @ w["hidden"].T) * (active > 0)
                grad = {
                    "filters": np.zeros_like(w["filters"]),
                    "bias": to_pooled.sum(0),
                    "hidden": active.T @ to_hidden,
                    "hidden_bias": to_hidden.sum(0),
                    "out": hidden.T @ error,
                    "out_bias": error.sum(keepdims=True),
                }
                columns = np.broadcast_to(np.arange(FILTERS), at.shape)
                for j in range(WIDTH):
                    np.add.at(grad["filters"][j], (np.take_along_axis(rows, at + j, 1), columns), to_pooled)
                t += 1
                rate = 0.01 * (1 - t / (steps + 1))
                for k, g in grad.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    w[k] -= rate * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-7)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of good quality of every text of a column."""
        out = []
        for _, _, data, offsets in text_slices(column):
            padded = np.concatenate([data, np.zeros(SEGMENT + WIDTH, np.uint8)])
            count = np.maximum(-(-np.diff(offsets) // SEGMENT), 1)
            first = np.concatenate([[0], np.cumsum(count)])
            start = np.repeat(offsets[:-1] - first[:-1] * SEGMENT, count) + np.arange(first[-1]) * SEGMENT
            left = np.repeat(offsets[1:], count) - start
            pooled = np.empty((first[-1], FILTERS), np.float32)
            span = np.arange(SEGMENT + WIDTH - 1)
            for lo in range(0, len(start), _BLOCK):
                rows = padded[start[lo : lo + _BLOCK, None] + span]
                rows[span >= left[lo : lo + _BLOCK, None]] = 0
                pooled[lo : lo + _BLOCK] = self.respond(rows).max(axis=1)
            # a chunk is a segment with the next one of the same text; the last segment closes the chunk before it
            last = first[1:] - 1
            chunk = pooled.copy()
            chunk[:-1] = np.maximum(pooled[:-1], pooled[1:])
            chunk[last] = np.where((count > 1)[:, None], chunk[np.maximum(last - 1, 0)], pooled[last])
            odds = self.judge(chunk)[0].astype(np.float64)
            sums = np.add.reduceat(odds, first[:-1])
            several = count > 1
            mean = np.where(several, (sums - odds[last]) / np.maximum(count - 1, 1), sums)
            out.append(1 / (1 + np.exp(-np.clip(mean, -50, 50))))
        return np.concatenate(out) if out else np.zeros(0)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, labelled_docs: int = LABELLED_DOCS) -> Network:
    """Fit the network on labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); other values and
    nulls are ignored.  With no usable label the network stays untrained and
    scores every text near one half.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").filter(~held_out()).select("doc_id", "quality")
    totals = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    parts = [known.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_docs) for q in (0, 1)]
    raw = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    size = 2 * SEGMENT
    room = F.greatest(F.length("raw") - size, F.lit(0))
    starts = F.array_distinct(F.array(*((room * i / (DOC_CHUNKS - 1)).cast("int") for i in range(DOC_CHUNKS))))
    sample = (
        docs.select("doc_id", raw.alias("raw"))
        # at most twice labelled_docs ids
        .join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id")
        .select("doc_id", "quality", F.transform(starts, lambda s: F.substring("raw", s + 1, size)).alias("chunks"))
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    network = Network()
    chunks = [c for row in sample["chunks"] for c in row]
    if not chunks:
        return network
    rows = np.zeros((len(chunks), size + WIDTH - 1), np.uint8)
    for i, c in enumerate(chunks):
        rows[i, : len(c)] = np.frombuffer(bytes(c), np.uint8)
    per_doc = sample["chunks"].map(len).to_numpy()
    quality = np.repeat(sample["quality"].to_numpy(), per_doc)
    share = {q: n / sum(totals.values()) for q, n in totals.items()}
    seen = {q: float(np.mean(quality == q)) for q in share}
    weights = np.array([share[q] / seen[q] if seen[q] else 0.0 for q in quality], np.float32)
    short = rows.copy()
    lengths = np.exp(np.random.default_rng(2).uniform(np.log(8), np.log(size), len(rows)))
    short[np.arange(rows.shape[1]) >= lengths[:, None]] = 0
    rows, quality, weights = np.concatenate([rows, short]), np.tile(quality, 2), np.tile(weights, 2)
    network.fit(rows, quality.astype(np.float32), weights)
    return network


def quality_scores(docs: DataFrame, network: Network) -> DataFrame:
    """``(doc_id, score)`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.scores(batch.column(1)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, docs.select("doc_id").schema.add("score", "double"))


def good_documents(docs: DataFrame, network: Network, least: float = GOOD) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score at least ``least``."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(network.scores(batch.column(text)) >= least))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document of the corpus, and whether its label was held out of the training."""
    docs = read_table(spark, base, "documents")
    network = train(docs, read_table(spark, base, "labels"))
    return quality_scores(docs, network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
