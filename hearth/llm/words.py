"""Vectorised word and n-gram hashing over Arrow string columns, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Documents are hashed in slices of about this many bytes, so the work arrays stay small.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_table(separators: bytes) -> np.ndarray:
    """Value of each byte in a word hash: 0 for separators, one value for both cases of A-Z."""
    values = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


# Words end at white space only, or at every ASCII character but letters and digits.
SPACED = _byte_table(b" \t\n\v\f\r")
ALPHANUMERIC = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """Words of a slice of documents: ``first`` is the slice's first row and ``n`` the number
    of rows, ``doc`` the row of each word counted from there, ``start`` its first byte in it."""

    first: int
    n: int
    doc: np.ndarray
    start: np.ndarray
    hash: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offset in them; nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer document has a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers = tuple(
            np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
            for b in (_BASE % 2**64, pow(_BASE, -1, 2**64))
        )
    return _powers


def hashed_words(texts: pa.Array, table: np.ndarray = SPACED) -> Iterator[Words]:
    """Hash every word of every text; words equal but for the case of A-Z have equal hashes."""
    data, offsets = string_bytes(texts)
    for first, end in slices(offsets):
        part, edges = data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        values = table[part]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edge = edges[:-1][edges[:-1] < len(part)]
        begins[edge] = inside[edge]
        starts = np.flatnonzero(begins)
        if not len(starts):
            none = np.zeros(0, np.int64)
            yield Words(first, end - first, none, none, none.astype(np.uint64))
            continue
        power, inverse = _powers_up_to(len(part))
        sums = np.add.reduceat(values * power[: len(part)], starts)
        doc = np.searchsorted(edges, starts, "right") - 1
        yield Words(first, end - first, doc, starts - edges[doc], mix(sums * inverse[starts]))


def ngrams(words: Words, width: int, whole_if_shorter: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rolling (Karp-Rabin) hashes of ``width`` consecutive words of one document: the row of
    each n-gram, its first word's position in the row, and its hash. A document with fewer
    words gives its whole sequence as one n-gram, or none."""
    doc, h = words.doc, words.hash
    counts = np.bincount(doc, minlength=words.n)
    before = np.cumsum(counts) - counts
    position = np.arange(len(doc)) - before[doc]
    rolled = np.zeros(len(doc), np.uint64)
    factor = np.uint64(1)
    left = counts[doc] - position
    for k in range(min(width, len(doc))):
        shifted = np.zeros(len(doc), np.uint64)
        shifted[: len(doc) - k] = h[k:]
        rolled += np.where(left > k, shifted, np.uint64(0)) * factor
        factor = np.uint64(int(factor) * int(_STEP) % 2**64)
    keep = left >= width
    if whole_if_shorter:
        keep |= (position == 0) & (counts[doc] < width)
    return doc[keep], position[keep], mix(rolled[keep])
