"""Remove passages that repeat across documents, found as repeated chunks.

A gear rolling hash over the last bytes decides where a text is cut, so equal
passages are cut alike wherever they stand and an insertion moves only the
chunks around it. Runs of chunks as long as a passage are compared by digest.
Documents have a fixed random order, and a passage stays in the first that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_blocks import BYTE_CODES, blocks, hash_spans, text_buffer

#: Bytes that decide about a cut, and the share of positions cut, one in 2 ** CUT_BITS.
GEAR_BYTES = 16
CUT_BITS = 4

#: No two cuts are nearer than this.
MIN_CHUNK = 12

#: Shorter runs of repeated chunks are ordinary phrases and stay.
MIN_REMOVED = 100

_GEAR = (BYTE_CODES >> np.uint64(20)).astype(np.uint32)


def chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start, in order: at every text's start and at the cuts inside texts.

    The hash of a position covers the ``GEAR_BYTES`` before it: each byte's code
    shifted by its distance. Doubling the covered span takes one pass for each
    power of two. Of cuts closer than ``MIN_CHUNK`` only the first counts.
    Characters of several bytes are not cut.
    """
    gear, width = _GEAR[data], 1
    while width < GEAR_BYTES:
        gear[width:] = gear[width:] + (gear[:-width] << np.uint32(width))
        width *= 2
    whole = (data & 0xC0) != 0x80
    cuts = np.flatnonzero((gear >> np.uint32(GEAR_BYTES - CUT_BITS)) & np.uint32((1 << CUT_BITS) - 1) == 0) + 1
    cuts = cuts[cuts < len(data)]
    cuts = cuts[whole[cuts]]
    text_start = offsets[np.searchsorted(offsets, cuts, "right") - 1]
    cuts = cuts[cuts - text_start >= GEAR_BYTES]  # the hash must not reach into the text before
    cuts = cuts[np.diff(cuts, prepend=-MIN_CHUNK) >= MIN_CHUNK]
    return np.union1d(cuts, offsets[:-1][np.diff(offsets) > 0])


def chunk_runs(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and digests of the shortest runs of chunks with ``min_bytes`` or more, in order of start.

    Every chunk has the run that starts with it and the one that ends with it,
    as far as its text reaches. Together they cover any longer run up to both ends.
    """
    starts = chunk_bounds(data, offsets)
    if not len(starts):
        return starts, starts, starts
    ends = np.append(starts[1:], len(data))
    text = np.searchsorted(offsets, starts, "right")
    high = np.append(ends, len(data) + 1)[np.searchsorted(ends, starts + max(min_bytes, 1))]
    low = np.append(starts, -1)[np.searchsorted(starts, ends - max(min_bytes, 1), "right") - 1]
    onward, back = high <= offsets[text], low >= offsets[text - 1]
    both = np.concatenate([starts[onward] * (len(data) + 1) + high[onward], low[back] * (len(data) + 1) + ends[back]])
    low, high = np.divmod(np.unique(both), len(data) + 1)
    return low, high, hash_spans(data, low, high).view(np.int64)


def later_copies(docs: DataFrame, min_bytes: int = MIN_REMOVED) -> DataFrame:
    """For each ``doc``, the digests of its runs of chunks that a document before it holds as well."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, offsets = text_buffer(block.column("text"))
            low, _, digests = chunk_runs(data, offsets, min_bytes)
            doc = block.column("doc").to_numpy()[np.searchsorted(offsets, low, "right") - 1]
            yield pa.RecordBatch.from_arrays([pa.array(digests), pa.array(doc)], ["digest", "doc"])

    found = docs.mapInArrow(run, "digest long, doc long")
    held = found.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("digest", "first")
    return found.join(held, "digest").where("doc > first").groupBy("doc").agg(F.collect_set("digest").alias("digests"))


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text", min_removed: int = MIN_REMOVED) -> DataFrame:
    """The documents with repeated passages cut out of their texts.

    A run of chunks is removed if it has ``min_removed`` bytes or more and one
    document before this one holds all of it; phrases that only different
    documents hold don't add up to a passage. Repeats within one document
    stay, and rows equal in key and text count as one document. Null and empty
    texts stay as they are. ``removed_spans`` lists start and end of what was
    cut, in bytes of the original; a column of that name is replaced.
    """
    doc = F.xxhash64(key, text)
    copies = later_copies(docs.select(doc.alias("doc"), F.col(text).alias("text")), min_removed)
    others = [c for c in docs.columns if c not in (text, "removed_spans")]
    rows = docs.select(F.struct(*(F.col(c) for c in others)).alias("row"), F.col(text).alias("text"), doc.alias("doc")).join(copies, "doc", "left").drop("doc")
    schema = rows.select("row", "text", F.array().cast("array<long>").alias("removed_spans")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, offsets = text_buffer(block.column("text"))
            low, high, digests = chunk_runs(data, offsets, min_removed)
            listed, at = block.column("digests"), np.searchsorted(low, offsets)
            repeated = np.zeros(len(low), bool)
            for row in np.flatnonzero(np.diff(at)):
                if listed[row].is_valid:
                    repeated[at[row] : at[row + 1]] = np.isin(digests[at[row] : at[row + 1]], listed[row].values.to_numpy())
            low, high = low[repeated], np.maximum.accumulate(high[repeated])
            owner = np.searchsorted(offsets, low, "right") - 1
            apart = (low[1:] > high[:-1]) | (owner[1:] != owner[:-1])  # runs that overlap or touch are cut as one
            first, last = np.append(True, apart)[: len(low)], np.append(apart, True)[: len(low)]
            low, high, owner = low[first], high[last], owner[first]
            spans: list[list[int]] = [[] for _ in range(block.num_rows)]
            for text_, a, b in zip(owner.tolist(), low.tolist(), high.tolist()):
                spans[text_] += [a - int(offsets[text_]), b - int(offsets[text_])]
            texts = [cut_out(value.as_py(), span) if span else value.as_py() for value, span in zip(block.column("text"), spans)]
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(texts, pa.string()), pa.array(spans, pa.list_(pa.int64()))], schema.names)

    cut = rows.mapInArrow(run, schema)
    return cut.select(*(F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns if c != "removed_spans"), "removed_spans")


def cut_out(text: str, spans: list[int]) -> str:
    """The text without the byte ranges given as start, end, start, ..."""
    data = text.encode()
    edges = [0, *spans, len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
