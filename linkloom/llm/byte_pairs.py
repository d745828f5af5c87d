"""Byte-level BPE: texts to token ids and back, by the merge ranks of a given vocabulary.

A text is split by ``PATTERN`` and every piece is merged on its own: of all
neighbouring parts whose bytes together are a token, the pair of lowest rank
is joined, the leftmost first, until no pair is a token.  A segment tree over
the byte positions of a piece holds the rank of the pair that begins at each
position, so the leftmost lowest pair stands at its root.  A merge changes the
tree in three places, which takes logarithmic time; a piece of n bytes costs
n log n, also where a text is one endless word.

Most pieces are common words.  Each Python worker keeps the ids of up to
``KEPT_PIECES`` short pieces; the result does not depend on it.  Short pieces
seen for the first time are merged together, each in a tree of its own: one
step makes the next merge in all of them.

A null or empty text has no ids.  Long texts are split in parts of about
``PART_CHARS`` characters at places where a piece ends in any case.  Rows are
handled one by one, so repeated rows give repeated results and an empty table
gives an empty one.  Columns other than ``doc_id`` and the one read are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.sources.tables import read_table

#: English contractions, words, numbers and runs of other characters, each with the space before it, and white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PART_CHARS = 1 << 20
KEPT_PIECES, KEPT_CHARS = 500_000, 40
#: Pieces of up to so many bytes are merged together, at most ``TOGETHER`` at once.
TOGETHER_BYTES, TOGETHER = (16, 64), 2048

_POSITION = (1 << 32) - 1
_NO_RANK = 1 << 30
_NO_PAIR = _NO_RANK << 32


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    end = list(range(1, n + 1))  # of the part that begins at a position
    before = list(range(-1, n))  # begin of the part before it
    # rank and position of the part at each position joined with the next one
    pairs = [ranks.get(piece[at : at + 2], _NO_RANK) << 32 | at for at in range(n)]
    pairs[-1] = _NO_PAIR
    tree = [_NO_PAIR] * leaves + pairs + [_NO_PAIR] * (leaves - n)
    half = leaves
    while half > 1:
        tree[half >> 1 : half] = map(min, tree[half : 2 * half : 2], tree[half + 1 : 2 * half : 2])
        half >>= 1
    while tree[1] < _NO_PAIR:
        at = tree[1] & _POSITION
        gone = end[at]
        end[at] = last = end[gone]
        if last < n:
            before[last] = at
        for place in (gone, at, before[at]):
            value = _NO_PAIR
            if place != gone and place >= 0 and end[place] < n:
                value = ranks.get(piece[place : end[end[place]]], _NO_RANK) << 32 | place
            node = place + leaves if place >= 0 else 0
            while node:
                if tree[node] == value:
                    break
                tree[node] = value
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class _Pairs:
    """Which two neighbouring tokens join, for many pieces at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([value])] for value in range(256)])
        joined = sorted(
            (ranks[token[:at]] << 32 | ranks[token[at:]], rank)
            for token, rank in ranks.items()
            for at in range(1, len(token))
            if token[:at] in ranks and token[at:] in ranks
        )
        self.keys, self.ranks = (np.array(column, np.int64) for column in zip(*joined, strict=True))

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each two tokens as one, or ``_NO_RANK``."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_RANK)


def merged_together(pieces: Sequence[bytes], leaves: int, pairs: _Pairs) -> list[bytes]:
    """Ids of many pieces of at most ``leaves`` (a power of two) bytes: ``merged`` with one segment tree per row of a table.

    Every step makes one merge in each piece that still has one.
    """
    size = np.fromiter(map(len, pieces), np.int64, len(pieces))
    here = np.arange(leaves) < size[:, None]
    width = leaves + 1  # the last column stands for the places before and after a piece
    token = np.full((len(pieces), width), _NO_RANK)
    token[:, :leaves][here] = pairs.single[np.frombuffer(b"".join(pieces), np.uint8)]
    end = np.tile(np.arange(1, width + 1), (len(pieces), 1))
    before = np.tile(np.arange(-1, leaves), (len(pieces), 1))
    before[:, 0] = leaves
    tree = np.full((len(pieces), 2 * leaves), _NO_PAIR)
    row, at = np.nonzero(here[:, 1:])
    tree[row, leaves + at] = pairs.joined(token[row, at], token[row, at + 1]) << 32 | at
    half = leaves
    while half > 1:
        tree[:, half >> 1 : half] = np.minimum(tree[:, half : 2 * half : 2], tree[:, half + 1 : 2 * half : 2])
        half >>= 1
    token, end, before, tree = (table.reshape(-1) for table in (token, end, before, tree))
    row = np.arange(len(pieces))
    while True:
        lowest = tree[row * (2 * leaves) + 1]
        more = lowest < _NO_PAIR
        row, lowest = row[more], lowest[more]
        if not len(row):
            break
        at, start, root = lowest & _POSITION, row * width, row * (2 * leaves)
        gone = end[start + at]
        last = end[start + gone]
        previous = before[start + at]
        end[start + at] = last
        before[start + last] = at
        token[start + at] = now = lowest >> 32
        token[start + gone] = _NO_RANK
        tree[root + leaves + gone] = _NO_PAIR
        tree[root + leaves + at] = pairs.joined(now, token[start + last]) << 32 | at
        first = previous == leaves
        previous[first] = gone[first]
        tree[root + leaves + previous] = pairs.joined(token[start + previous], now) << 32 | previous
        node = np.stack([gone, at, previous]) + leaves
        while node[0, 0] > 1:
            value = np.minimum(tree[root + node], tree[root + (node ^ 1)])
            node >>= 1
            tree[root + node] = value
    token = token.reshape(-1, width)
    left = token < _NO_RANK
    ids = token[left].astype("<u4").tobytes()
    stop = (4 * np.cumsum(left.sum(axis=1))).tolist()
    return [ids[lo:hi] for lo, hi in zip([0, *stop], stop, strict=False)]


class Vocabulary:
    """Tokens with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a file of base64 tokens, each followed by its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    def __getattr__(self, name: str):
        """What a worker needs is built when it is first asked for."""
        if name == "_known":
            self._known = {}
        elif name == "_pairs":
            self._pairs = _Pairs(self.ranks)
        elif name == "_split":
            self._split = regex.compile(self.pattern)
        elif name == "_tokens":
            self._tokens = {rank: token for token, rank in self.ranks.items()}
        else:
            raise AttributeError(name)
        return self.__dict__[name]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        found: list[list[bytes]] = []
        parts: list[tuple[list[bytes], list[str]]] = []
        size = 0
        for text in texts:
            found.append([])
            for lo, hi in _parts(text):
                parts.append((found[-1], self._split.findall(text, lo, hi)))
                size += hi - lo
                if size >= PART_CHARS:
                    self._look_up(parts)
                    parts, size = [], 0
        self._look_up(parts)
        return list(map(b"".join, found))

    def _look_up(self, parts: list[tuple[list[bytes], list[str]]]) -> None:
        """Add the ids of each part's pieces to the list that comes with it."""
        known = self._known
        new = set().union(*(pieces for _, pieces in parts)).difference(known)
        known.update(self._merged(new))
        for found, pieces in parts:
            found.append(b"".join(map(known.__getitem__, pieces)))
        # common pieces come early, so a full store keeps what it has
        full = len(known) > KEPT_PIECES
        for piece in new:
            if full or len(piece) > KEPT_CHARS:
                del known[piece]

    def _merged(self, pieces: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its ids."""
        short: dict[int, list[tuple[str, bytes]]] = {leaves: [] for leaves in TOGETHER_BYTES}
        for piece in pieces:
            data = piece.encode()
            leaves = next((leaves for leaves in TOGETHER_BYTES if len(data) <= leaves), None)
            if leaves and data not in self.ranks:
                short[leaves].append((piece, data))
            else:
                ids = merged(data, self.ranks)
                yield piece, pack(f"<{len(ids)}I", *ids)
        for leaves, alike in short.items():
            for lo in range(0, len(alike), TOGETHER):
                names, data = zip(*alike[lo : lo + TOGETHER], strict=True)
                yield from zip(names, merged_together(data, leaves, self._pairs), strict=True)

    def decode(self, ids: bytes) -> bytes:
        """The text's bytes; an id that is not in the vocabulary is a KeyError."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


#: White space after another character always begins a new piece.
_PIECE_END = regex.compile(r"(?<=\S)(?=\s)")


def _parts(text: str) -> Iterator[tuple[int, int]]:
    lo = 0
    while lo < len(text):
        found = _PIECE_END.search(text, lo + PART_CHARS) if lo + PART_CHARS < len(text) else None
        hi = found.start() if found else len(text)
        yield lo, hi
        lo = hi


def encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every ``text``, as little-endian unsigned 32-bit integers."""
    # the vocabulary is a file of fixed size; as a broadcast it outlives a task, and the kept pieces with it
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = shared.value.encode(text.as_py() or "" for text in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, docs.select("doc_id").schema.add("ids", "binary"))


def decoded(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, ids, bytes)``: the rows of ``encoded`` with the UTF-8 bytes their ``ids`` stand for; null ids stand for none."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(ids.as_py() or b"") for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    rows = tokens.select("doc_id", "ids")
    return rows.mapInArrow(run, tokens.select("doc_id", "ids").schema.add("bytes", "binary"))


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of each text's ids and of the bytes decoded from them."""
    return decoded(encoded(docs, vocabulary), vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text read back from them.

    ``tokenizer_dir`` holds the vocabulary file; by default the folder that
    the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, base, "documents"), Vocabulary.load(os.path.join(folder, RANKS_FILE)))
