"""Words and word shingles of whole texts, as NumPy arrays over Arrow batches.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Words are known by 64-bit keys
of their bytes, with A-Z in lower case unless the case is to count.  Texts are handled in slices of a few
megabytes, so memory doesn't follow the size of a batch; a longer text is a
slice of its own.  A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = np.random.default_rng(20_240_601).integers(1, 2**63, size=256, dtype=np.uint64) | np.uint64(1)
_CASED = _LETTERS.copy()
_LETTERS[65:91] = _LETTERS[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: list[np.ndarray] = []


@dataclass
class Words:
    """The words of ``docs`` texts: the text each is in, its first and last byte (exclusive), its key."""

    docs: int
    data: np.ndarray
    offsets: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.docs)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        with np.errstate(over="ignore"):
            tables = []
            for base in (_BASE, _INVERSE):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers


def find_words(column: pa.Array, cased: bool = False) -> Words:
    data, offsets = text_bytes(column)
    docs, n = len(offsets) - 1, len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(docs, data, offsets, none, none, none, none.astype(np.uint64))
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    here = inside[1:-1]
    start = np.flatnonzero(here & (~inside[:-2] | first[:-1]))
    end = np.flatnonzero(here & (~inside[2:] | first[1:])) + 1
    up, down = power_tables(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_CASED if cased else _LETTERS)[data] * up[:n], out=total[1:])
    key = mix((total[end] - total[start]) * down[start])
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(docs, data, offsets, doc, start, end, key)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``width`` words, and the text each is in, in text order.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    n = len(words.key)
    counts = words.counts
    ends = np.cumsum(counts)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    left = ends[words.doc] - np.arange(n)  # words from here to the end of the text
    whole = (counts[words.doc] < width) & (left == counts[words.doc])
    at = np.flatnonzero((left >= width) | whole)
    take = np.minimum(left[at], width)
    key = np.zeros(len(at), dtype=np.uint64)
    for j in range(width):
        more = take > j
        word = words.key[np.minimum(at + j, n - 1)]
        key = np.where(more, key * _STEP + word, key)
    return mix(key + take.astype(np.uint64)), words.doc[at]


def distinct_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys of each text: all keys, sorted within each text, and where each text's keys start."""
    key, doc = shingles(words, width)
    edges = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=words.docs))])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        key[a:b].sort()
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    key, doc = key[new], doc[new]
    return key, np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=words.docs))]).astype(np.int64)
