"""Words and word shingles of many texts at once, as numpy arrays.

The functions work on the UTF-8 buffer of an Arrow string column, so a task
never creates one Python object per word.  A word is a run of ASCII letters
and digits and of non-ASCII characters, compared without regard to case
(ASCII and Latin-1).  A shingle is ``size`` consecutive words; a text with
fewer words has one shingle of all of them, a text without words has none.
Hashes are polynomials modulo 2**64 over random byte codes: every
sub-sequence's hash is a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _letters() -> np.ndarray:
    ok = np.zeros(256, bool)
    for lo, hi in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
        ok[lo:hi] = True
    return ok


def _codes() -> np.ndarray:
    codes = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=_U)
    codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


_LETTER = _letters()
_CODE = _codes()
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 4096), base, _U)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=_U)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[starts[i]:ends[i]]`` for every i, equal wherever the values are equal."""
    n = len(values)
    sums = np.zeros(n + 1, _U)
    np.cumsum(values * _power(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, n + 1)[starts])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields ``(first row, row after the last, bytes, offsets)``; nulls count
    as empty texts, and a text longer than ``limit`` is a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets - offsets[lo], limit, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut long data between words, so that per-byte arrays stay small."""
    lo = 0
    while lo < len(data):
        hi = lo + SLICE_BYTES
        while hi < len(data):
            gap = np.flatnonzero(~_LETTER[data[hi : hi + 4096]])
            if len(gap):
                hi += int(gap[0])
                break
            hi += 4096
        hi = min(hi, len(data))
        yield lo, hi
        lo = hi


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more entry than texts)."""
    hashes, at = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    for lo, hi in _pieces(data):
        part = data[lo:hi]
        upper = np.flatnonzero((part[1:] >= 0x80) & (part[1:] <= 0x9E) & (part[1:] != 0x97) & (part[:-1] == 0xC3)) + 1
        if len(upper):
            part = part.copy()
            part[upper] += 0x20
        letter = np.zeros(len(part) + 2, bool)
        letter[1:-1] = _LETTER[part]
        edge = cut[lo : hi + 1]
        starts = np.flatnonzero(letter[1:] & (~letter[:-1] | edge))
        ends = np.flatnonzero(letter[:-1] & (~letter[1:] | edge))
        hashes.append(_spans(_CODE[part], starts, ends))
        at.append(starts + lo)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(at), offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles in text order, and where each text's shingles begin."""
    word, first = words(data, offsets)
    count = np.diff(first)
    position = np.arange(len(word))
    end = np.repeat(first[1:], count)
    keep = (position + size <= end) | (position == np.repeat(first[:-1], count))
    position, end = position[keep], end[keep]
    return _spans(word, position, np.minimum(position + size, end)), np.concatenate(
        [[0], np.cumsum(np.where(count > 0, np.maximum(count - size + 1, 1), 0))]
    )


def terms(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: their 44-bit ids in ascending order, how often each occurs, and offsets.

    Texts are numbered within one slice, which leaves 20 bits for the text.
    """
    text = np.repeat(np.arange(len(offsets) - 1, dtype=_U), np.diff(offsets))
    key = np.sort((text << _U(44)) | (hashes >> _U(20)))
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    distinct = key[new]
    first = np.searchsorted(distinct, np.arange(len(offsets), dtype=_U) << _U(44))
    return distinct & _U((1 << 44) - 1), np.diff(np.append(new, len(key))), first


def parities(terms: np.ndarray, offsets: np.ndarray, bits: int, heavy: np.ndarray | None = None) -> np.ndarray:
    """One row of ``bits / 64`` integers per set: each bit tells whether an odd number of its terms falls into the bit's slot.

    The sketches of two sets differ in at most as many bits as the sets differ
    in terms.  Terms marked ``heavy`` have two slots and count twice.
    """
    n = len(offsets) - 1
    at = np.repeat(np.arange(n), np.diff(offsets)) * bits
    slot = at + (terms % _U(bits)).astype(np.int64)
    if heavy is not None:
        slot = np.append(slot, at[heavy] + ((terms[heavy] >> _U(20)) % _U(bits)).astype(np.int64))
    odd = np.bincount(slot, minlength=n * bits).astype(np.uint8) & 1
    return np.packbits(odd.reshape(n, bits), axis=1).view(np.int64)


def similarities(
    left: tuple[np.ndarray, np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> np.ndarray:
    """Weighted Jaccard similarity of the i-th set on the left to the i-th on the right; 0 where both are empty.

    Each side is ``(terms, weights, offsets)`` with terms as ``terms`` gives them.
    """
    row, key, weight = [], [], []
    for term, weights, first in (left, right):
        rows = np.repeat(np.arange(len(first) - 1, dtype=_U), np.diff(first))
        row.append(rows.astype(np.int64))
        key.append((rows << _U(44)) | term)
        weight.append(np.asarray(weights, np.float64))
    n = len(left[2]) - 1
    total = sum(np.bincount(r, w, n) for r, w in zip(row, weight, strict=True))
    if not len(key[1]):
        return np.zeros(n)
    at = np.minimum(np.searchsorted(key[1], key[0]), len(key[1]) - 1)
    both = key[1][at] == key[0]
    shared = np.bincount(row[0][both], np.minimum(weight[0][both], weight[1][at[both]]), n)
    return shared / np.maximum(total - shared, 1e-12)
