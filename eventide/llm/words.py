"""Words of Arrow text columns as NumPy arrays.

A batch of texts is handled as one byte array, so finding and hashing words
costs a few vector operations however many documents it holds. Equal words have
equal 64-bit names in every task, without a shared dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES = np.arange(256)
# Bytes that end a word where words are split at ASCII white space.
NOT_SPACE = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
# A-Z as a-z, all other bytes as they are.
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES).astype("u1")
# Digits, letters and everything outside ASCII.
ALPHANUMERIC = ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((LOWER >= 0x61) & (LOWER <= 0x7A)) | (BYTES >= 0x80)

_random = np.random.default_rng(20240304)
_BYTE_VALUE = _random.integers(1, 2**64 - 1, 256, dtype="u8")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts, in order.

    ``row`` is each word's text, ``start`` and ``end`` its bytes in ``data``,
    ``name`` its hash, and ``first`` the index of the first word of each text
    (with one more entry for the end).
    """

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    name: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (nulls as empty) and where each text starts in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.empty(0, "u1"), np.zeros(1, "i8")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, "i8")[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, "u1") if data is not None else np.empty(0, "u1")
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold: np.ndarray | None = None) -> Words:
    """Maximal runs of ``word_bytes`` in each text, hashed after mapping bytes through ``fold``."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    edge = np.empty(len(data) + 1, bool)  # a word starts or ends before this byte
    edge[0] = inside[0]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:])
    # Where one text ends in a word and the next starts with one, a word ends and another starts.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts - 1]]
    edges = np.flatnonzero(edge)
    if len(joined):
        edges = np.sort(np.concatenate([edges, joined, joined]))
    start, end = edges[::2], edges[1::2]
    values = _BYTE_VALUE[data if fold is None else fold[data]]
    powers = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum(values * powers[0][:len(data)], out=sums[1:])
    name = mix((sums[end] - sums[start]) * powers[1][start])
    first = np.searchsorted(start, offsets)
    first[-1] = len(start)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, row, start, end, name, first)


_known_powers: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if not _known_powers or len(_known_powers[0]) < n:
        size = -(-n // (1 << 20)) << 20  # kept by the worker, so hardly more than needed
        _known_powers[:] = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, "u8")
            steps[0] = 1
            _known_powers.append(np.multiply.accumulate(steps))
    return _known_powers


def sequence_names(name: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive names, by its first index."""
    n = max(0, len(name) - length + 1)
    out = np.zeros(n, "u8")
    for k in range(length):
        out *= _BASE
        out += name[k:k + n]
    return mix(out)


def in_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``most`` bytes of text, never inside a row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
