"""Near-duplicate embeddings: an inverted-list index with product quantisation.

Vectors of the same label are linked if their cosine is at least
``threshold``.  On unit vectors that is a distance of at most
``sqrt(2 - 2 * threshold)``, and every step of the search keeps all pairs
within that radius:

* every vector is assigned to the inverted list of its nearest coarse centroid;
* what remains of it is coded in short subspaces, one codeword each, and the
  length of the coding error is stored with the code;
* a query probes every list whose cell it is close enough to (the distance to
  the plane between two cells is known exactly), so the number of probes
  follows from the radius instead of being a setting;
* in a list, the distances from the query to all codes come from a table per
  subspace; a vector whose distance exceeds the radius by more than its coding
  error is no match;
* the others are compared exactly, in double precision.

A pair in two different lists is looked at from the later list only.  Lists
are split into blocks of about ``BLOCK`` vectors, and each pair of blocks is
one small task that returns counts and a spanning forest instead of all pairs.
Equal vectors are one record with a count.

The centroids and codewords are fitted on a sample of at most ``SAMPLE_ROWS``
vectors and ``SAMPLE_VALUES`` numbers.  All vectors are indexed.  Vectors that are null, zero or hold a null or non-finite component,
and those without a label, link with nothing; vectors of different length do
not link either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.components import linked_components
from linkloom.operators.steps import cut
from linkloom.sources.tables import read_table

THRESHOLD = 0.98
SAMPLE_ROWS, SAMPLE_VALUES = 10_000, 10_000_000
MOST_LISTS, CODEWORDS, SUBSPACE = 1024, 128, 4
BLOCK = 1024
_SLACK = 1e-4


def _centroids(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means, started from evenly spaced points; empty clusters keep their place."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T - (centres**2).sum(1) / 2, axis=1)
        order = np.argsort(nearest, kind="stable")
        found, first = np.unique(nearest[order], return_index=True)
        centres[found] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(points)))[:, None]
    return centres


class Index:
    """Coarse centroids and subspace codewords for unit vectors of one length."""

    def __init__(self, sample: np.ndarray, lists: int, radius: float):
        self.radius = radius
        self.coarse = _centroids(sample, lists)
        rest = self._split(sample - self.coarse[self.nearest(sample)])
        self.words = [_centroids(part, CODEWORDS) for part in rest]

    @staticmethod
    def _split(points: np.ndarray) -> list[np.ndarray]:
        return [points[:, lo : lo + SUBSPACE] for lo in range(0, points.shape[1], SUBSPACE)]

    def nearest(self, x: np.ndarray) -> np.ndarray:
        return np.argmax(x @ self.coarse.T - (self.coarse**2).sum(1) / 2, axis=1)

    def probes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, list)`` of every list up to the row's own that can hold a vector within the radius."""
        own = self.nearest(x)
        far = ((x[:, None] - self.coarse) ** 2).sum(2) if len(x) * self.coarse.size < 1e7 else (
            (x**2).sum(1)[:, None] - 2 * x @ self.coarse.T + (self.coarse**2).sum(1)
        )
        between = np.sqrt(np.maximum(((self.coarse[own][:, None] - self.coarse) ** 2).sum(2), 1e-12))
        to_plane = (far - far[np.arange(len(x)), own][:, None]) / (2 * between)
        return np.nonzero((to_plane <= self.radius + _SLACK) & (np.arange(len(self.coarse)) <= own[:, None]))

    def encode(self, x: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes ``(row, subspace)`` of the vectors of list ``at`` and the lengths of their coding errors."""
        codes, error = [], np.zeros(len(x))
        for part, words in zip(self._split(x - self.coarse[at]), self.words, strict=True):
            code = np.argmax(part @ words.T - (words**2).sum(1) / 2, axis=1)
            codes.append(code)
            error += ((part - words[code]) ** 2).sum(1)
        return np.stack(codes, 1), np.sqrt(error)

    def candidates(self, queries: np.ndarray, at: int, codes: np.ndarray, error: np.ndarray) -> np.ndarray:
        """Which ``(query, entry)`` pairs of list ``at`` may be within the radius, by table lookups."""
        distance = np.zeros((len(queries), len(codes)), np.float32)
        for m, (part, words) in enumerate(zip(self._split(queries - self.coarse[at]), self.words, strict=True)):
            table = (part**2).sum(1)[:, None] - 2 * part @ words.T + (words**2).sum(1)
            distance += table[:, codes[:, m]]
        return np.sqrt(np.maximum(distance, 0)) <= self.radius + error + _SLACK


def _matrix(column: pa.Array, dtype: type = np.float64) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(dtype)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _forest(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a link matrix can reach within it."""
    top = np.iinfo(np.int64).max
    rows, columns = rows.copy(), columns.copy()
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns, top).min(axis=1))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], top).min(axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _links_of_length(vectors: DataFrame, rows: int, length: int, threshold: float) -> DataFrame:
    """``(node, links, reach)`` rows out of distinct vectors of one length (``label``, ``node``, ``copies``, ``embedding``)."""
    most = max(1, min(SAMPLE_ROWS, SAMPLE_VALUES // length))
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(most).select("embedding").toArrow()
    lists = max(1, min(MOST_LISTS, round(rows**0.5 / 4)))
    index = Index(_unit(_matrix(sample.column(0))).astype(np.float32), lists, (2 - 2 * threshold) ** 0.5)

    def probe(batches):
        for batch in batches:
            x = _unit(_matrix(batch.column("embedding"))).astype(np.float32)
            own = index.nearest(x)
            for lo in range(0, len(x), 1024):
                row, at = index.probes(x[lo : lo + 1024])
                row += lo
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(row)).columns, pa.array(at), pa.array(own[row] == at)], [*batch.schema.names, "list", "own"]
                )

    probes = cut(vectors.mapInArrow(probe, vectors.select("*").schema.add("list", "long").add("own", "boolean")))
    sizes = (
        probes.groupBy("label", "list")
        .agg(F.count(F.lit(1)).alias("queries"), F.count_if("own").alias("entries"))
        .select(
            "label",
            "list",
            F.ceil(F.col("queries") / BLOCK).cast("int").alias("query_blocks"),
            F.ceil(F.col("entries") / BLOCK).cast("int").alias("entry_blocks"),
        )
        .filter("entry_blocks > 0")
    )
    blocked = probes.join(sizes, ["label", "list"])
    place = F.xxhash64("node")
    key = ["label", "list", "query_block", "entry_block"]
    queries = blocked.withColumn("query_block", F.pmod(place, "query_blocks").cast("int")).withColumn(
        "entry_block", F.explode(F.sequence(F.lit(0), F.col("entry_blocks") - 1))
    )
    entries = (
        blocked.filter("own")
        .withColumn("entry_block", F.pmod(place, "entry_blocks").cast("int"))
        .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
    )
    columns = [*key, "own", "node", "copies", "embedding"]
    # new names for the columns tell the two sides apart
    entries = entries.select(*(F.col(c).alias(c) for c in columns))

    def compare(query: pa.Table, entry: pa.Table) -> pa.Table:
        out = {"node": [], "links": [], "reach": []}
        if query.num_rows and entry.num_rows:
            at = query.column("list")[0].as_py()
            a, b = _unit(_matrix(query.column("embedding"))), _unit(_matrix(entry.column("embedding")))
            ids, copies, own = (query.column(c).to_numpy() for c in ("node", "copies", "own"))
            entry_ids, entry_copies = (entry.column(c).to_numpy() for c in ("node", "copies"))
            near = index.candidates(a.astype(np.float32), at, *index.encode(b.astype(np.float32), at))
            near &= ids[:, None] != entry_ids
            i, j = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            linked = near[np.ix_(i, j)] & (a[i] @ b[j].T >= threshold)
            if linked.any():
                reach, entry_reach = _forest(linked, ids[i], entry_ids[j])
                # within one list both vectors of a pair are queries; otherwise this is the pair's only meeting
                back = (linked & ~own[i][:, None]).T @ copies[i]
                out = {
                    "node": np.concatenate([ids[i], entry_ids[j]]),
                    "links": np.concatenate([linked @ entry_copies[j], back]),
                    "reach": np.concatenate([reach, entry_reach]),
                }
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    pairs = queries.select(columns).groupBy(key).cogroup(entries.groupBy(key))
    return pairs.applyInArrow(compare, "node long, links long, reach long")


def embedding_links(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable by links, and ``kept`` marks that row.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("usable", F.coalesce(usable & F.col("vec_id").isNotNull(), F.lit(False)))
    same = ["label", "embedding"]
    vectors = cut(
        rows.filter("usable").groupBy(same).agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )
    found = embeddings.sparkSession.createDataFrame([], "node long, links long, reach long")
    for length, n in vectors.groupBy(F.size("embedding")).count().collect():
        found = found.unionByName(_links_of_length(vectors.filter(F.size("embedding") == length), n, length, threshold))
    found = cut(found)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = linked_components(found.select(F.col("node").alias("src"), F.col("reach").alias("dst")))
    per_vector = (
        vectors.join(counts, "node", "left")
        .join(components.withColumnRenamed("node_id", "node"), "node", "left")
        .select(
            F.xxhash64(*same).alias("hash"),
            *same,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = rows.filter("usable").withColumn("hash", F.xxhash64(*same)).join(per_vector, ["hash", *same])
    alone = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (
        linked.select("vec_id", "n_links", "component_id")
        .unionByName(alone)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of near-duplicate vectors in the embeddings table."""
    return embedding_links(read_table(spark, base, "embeddings"))
