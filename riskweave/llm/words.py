"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Words are runs of characters other than the blanks ``\\x20`` and ``\\x09-\\x0D``. The blanks are
single bytes that never occur inside another UTF-8 character, so words can be cut on bytes.
Every word gets a 64-bit hash of its bytes (a polynomial over random byte codes, then mixed), and
runs of words get a hash of their words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 20

IS_BLANK = np.zeros(256, bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), _BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Words(NamedTuple):
    """Words of a batch of texts. ``first[d]:first[d + 1]`` are the words of text ``d``."""

    data: np.ndarray  # bytes of all texts, one after another
    text_start: np.ndarray  # where each text begins in data, and the end of the last
    start: np.ndarray  # where each word begins in data
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and where each begins (null texts are empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of ``texts``; with ``lower``, A-Z count as a-z."""
    data, text_start = text_bytes(texts)
    if lower:
        data = TO_LOWER[data]
    return find_runs(data, text_start, ~IS_BLANK[data])


def find_runs(data: np.ndarray, text_start: np.ndarray, inside: np.ndarray) -> Words:
    """The longest runs of bytes that are ``inside``, each within one text."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = text_start[1:-1][(text_start[1:-1] > 0) & (text_start[1:-1] < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, text_start, start, end, np.searchsorted(start, text_start), _hash_spans(data, start, end))


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; works in blocks so that memory doesn't follow the texts."""
    out = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = int(start[at])
        to = max(at + 1, int(np.searchsorted(end, low + _BLOCK, "right")))
        high = int(end[to - 1])
        if high - low > _BLOCK:  # one word longer than a block: hash its blocks, then join them
            value = np.uint64(0)
            for b in range(low, high, _BLOCK):
                part = _BYTE_CODES[data[b : min(high, b + _BLOCK)]]
                value = mix(np.array([(part * _UP[: len(part)]).sum(dtype=np.uint64) ^ value]))[0]
            out[at] = value
        else:
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_BYTE_CODES[data[low:high]] * _UP[: high - low], out=sums[1:])
            s, e = start[at:to] - low, end[at:to] - low
            out[at:to] = (sums[e] - sums[s]) * _DOWN[s] + (e - s).astype(np.uint64)
        at = to
    return mix(out)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values (``len - n + 1`` of them, in order)."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(m, np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += hashes[k : k + m]
    return mix(out)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.binary_length(batch.column(text)).fill_null(0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to

