"""Vectorised word hashing over Arrow string columns.

The text operators run inside ``mapInArrow`` tasks. They treat a run of rows
as one UTF-8 byte buffer, so finding words and hashing them costs a few NumPy
passes instead of a Python loop over words. A word is a run of ASCII letters
(lower-cased), digits and bytes of non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 20

#: Spans of more bytes than this don't rely on polynomial sums, whose weak patterns take 1,024 bytes or more.
LONG_SPAN = 1_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _normal_bytes() -> np.ndarray:
    """Each byte's lower-case form; 0 for bytes that separate words."""
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
        table[low:high] = np.arange(low, high)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


NORMAL = _normal_bytes()
BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: np.uint64, count: int, cache: dict = {}) -> np.ndarray:
    known = cache.get(int(base))
    if known is None or len(known) < count:
        factors = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = cache[int(base)] = np.multiply.accumulate(factors)
    return known


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit content hashes of the byte spans [start, end), given in order of start.

    Differences of one running polynomial sum give every span's hash, so
    overlapping spans cost nothing extra. Works through ``BLOCK_BYTES`` at a
    time to bound memory. Long spans get a cryptographic hash, since certain long
    patterns of two letters have equal polynomial sums.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(starts, base + BLOCK_BYTES)))
        low, high = starts[first:last] - base, ends[first:last] - base
        part = data[base : base + int(high.max())]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_CODES[part] * _powers(_STEP, len(part))[: len(part)], out=sums[1:])
        out[first:last] = (sums[high] - sums[low]) * _powers(_STEP_INVERSE, len(part))[low]
        first = last
    out = mix(out)
    for i in np.flatnonzero(ends - starts > LONG_SPAN):
        out[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def all_gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive bytes."""
    if len(data) < n:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * _powers(_STEP, len(data))[: len(data)], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * _powers(_STEP_INVERSE, len(data))[: len(data) - n + 1])


@dataclass
class Words:
    """The words of a block of texts: byte spans, hashes, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # word range of text i: bounds[i] to bounds[i + 1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes on end and the n + 1 offsets between them; null counts as empty."""
    column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal true runs; no run crosses one of the bounds."""
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the texts in a buffer; no word crosses from one text into the next."""
    normal = NORMAL[data]
    starts, ends = runs(normal != 0, offsets)
    return Words(normal, starts, ends, hash_spans(normal, starts, ends), np.searchsorted(starts, offsets))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive word hashes (len(words) - n + 1 of them, or none)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count].copy()
    for k in range(1, n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k : k + count]
    return mix(out)


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice record batches so that each slice holds about ``limit`` text bytes, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(row, stop - row)
            row = stop
