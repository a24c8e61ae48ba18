"""Find benchmark passages inside documents with a prefix-filtered join.

A window is ``window_words`` consecutive words of a benchmark item, or a whole
item that is shorter. A document contains a window only if it contains the
window's rarest word, so that word alone serves as the join token: windows are
looked up by it, placed by its offset, dropped if they would start or end
outside the document, and then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.near_duplicates import text_ngrams
from tessera.llm.text_blocks import blocks, find_words, runs, text_buffer
from tessera.session import materialize

#: Benchmark text held by the driver and each task at once; a larger benchmark is joined part by part.
PART_BYTES = 16 << 20


@dataclass
class WindowIndex:
    """Distinct benchmark windows, ordered by their rarest word. A window is a range of the benchmark's words."""

    tokens: np.ndarray  # distinct join tokens, sorted
    ranges: np.ndarray  # windows of token i: ranges[i] to ranges[i + 1]
    words: np.ndarray  # word hashes of all items, on end
    starts: np.ndarray  # of window i in words
    lengths: np.ndarray
    offsets: np.ndarray  # of the token in its window
    item_starts: np.ndarray  # items of window i: item_numbers[item_starts[i]:item_ends[i]]
    item_ends: np.ndarray
    item_numbers: np.ndarray
    items: list[str | None]


def _expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges [start, end): the number of the range and the value, for each value in it."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(starts)), sizes)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[of]


def index_windows(items: list[str | None], words: np.ndarray, bounds: np.ndarray, ranks: np.ndarray, window_words: int) -> WindowIndex:
    """Order windows by their rarest word.

    ``words`` holds the word hashes of all items, item i's from ``bounds[i]`` to ``bounds[i + 1]``, and
    ``ranks`` the place of each of them among all different words, rarest first.
    """
    sizes = np.diff(bounds)
    item, start = _expand(bounds[:-1], bounds[:-1] + np.where(sizes > 0, np.maximum(sizes - window_words + 1, 1), 0))
    grams = text_ngrams(words, bounds, window_words)[start]
    order = np.argsort(grams, kind="stable")
    item, start, grams = item[order].astype(np.int32), start[order], grams[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, np.int64)
    last, start = np.append(first, len(grams))[1:], start[first]
    length = np.minimum(sizes[item[first]], window_words).astype(np.int32)
    rarest, offset = np.full(len(start), len(words), np.int64), np.zeros(len(start), np.int32)
    for k in range(window_words):
        rank = np.where(k < length, ranks[np.minimum(start + k, len(words) - 1)], len(words)) if len(start) else rarest
        better = rank < rarest
        rarest[better], offset[better] = rank[better], k
    token = words[start + offset]
    order = np.argsort(token, kind="stable")
    tokens, ranges = np.unique(token[order], return_index=True)
    return WindowIndex(tokens, np.append(ranges, len(order)), words, start[order], length[order], offset[order], first[order], last[order], item, items)


def find_windows(hashes: np.ndarray, bounds: np.ndarray, index: WindowIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of indexed windows in texts: text number, first word, window number."""
    none = np.zeros(0, np.int64)
    if not len(index.tokens) or not len(hashes):
        return none, none, none
    token = np.minimum(np.searchsorted(index.tokens, hashes), len(index.tokens) - 1)
    at = np.flatnonzero(index.tokens[token] == hashes)
    text = np.searchsorted(bounds, at, "right") - 1
    found = []
    for low in range(0, len(at), 1 << 16):  # bounds the memory of very common tokens
        part = slice(low, low + (1 << 16))
        of, window = _expand(index.ranges[token[at[part]]], index.ranges[token[at[part]] + 1])
        start, of = at[part][of] - index.offsets[window], text[part][of]
        fits = (start >= bounds[of]) & (start + index.lengths[window] <= bounds[of + 1])
        of, start, window = of[fits], start[fits], window[fits]
        for k in range(index.lengths.max()):
            theirs = index.words[np.minimum(index.starts[window] + k, len(index.words) - 1)]
            same = (k >= index.lengths[window]) | (hashes[np.minimum(start + k, len(hashes) - 1)] == theirs)
            of, start, window = of[same], start[same], window[same]
        found.append((of, start, window))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (none, none, none)


def word_counts(docs: DataFrame, words: np.ndarray, text: str) -> np.ndarray:
    """How often each of the given word hashes (sorted) occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for block in blocks(batches, text):
            hashes = find_words(*text_buffer(block.column(text))).hashes
            place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            total += np.bincount(place[words[place] == hashes], minlength=len(words))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    found = np.zeros(len(words), np.int64)
    if not len(words):
        return found
    counts = docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    found[counts.column("word").to_numpy()] = counts.column("n").to_numpy()
    return found


def _mark(docs: DataFrame, index: WindowIndex, text: str) -> DataFrame:
    """Merge one index's occurrences into the columns ``hit_spans`` and ``item_ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            words = find_words(*text_buffer(block.column(text)))
            texts, starts, windows = find_windows(words.hashes, words.bounds, index)
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + index.lengths[windows], -1)
            earlier = block.column("hit_spans")
            spans = earlier.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
            base = np.repeat(words.bounds[:-1], np.diff(earlier.offsets.to_numpy()) // 2)
            np.add.at(cover, spans[:, 0] + base, 1)
            np.add.at(cover, spans[:, 1] + base, -1)
            first, last = runs(np.cumsum(cover[:-1]) > 0, words.bounds)
            owner = np.searchsorted(words.bounds, first, "right") - 1
            flat = (np.stack([first, last], 1) - words.bounds[owner][:, None]).ravel()
            sizes = np.bincount(owner, minlength=block.num_rows) * 2
            items = [set(x) for x in block.column("item_ids").to_pylist()]
            for of, window in set(zip(texts.tolist(), windows.tolist())):
                names = (index.items[i] for i in index.item_numbers[index.item_starts[window] : index.item_ends[window]])
                items[of].update(name for name in names if name is not None)
            made = {
                "n_words": pa.array(np.diff(words.bounds), pa.int64()),
                "hit_spans": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(flat, pa.int64())),
                "item_ids": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([made.get(name, block.column(name)) for name in block.schema.names], block.schema.names)

    return docs.mapInArrow(run, docs.schema)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window_words: int = 13,
    min_share: float = 0.05,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    ``n_words``; ``hit_spans``, the word ranges inside any window, flattened as
    start, end, start, ...; ``item_ids``, the items with an occurring window,
    as sorted strings; ``n_hit``, the words in those ranges; ``contaminated``,
    true if ``n_hit`` is positive and at least ``min_share`` of ``n_words``.

    A null or empty text has no words and is clean. Windows of items without an
    id count as hits but name no item. An empty benchmark leaves all clean. If
    the documents have a column of one of these names, it is replaced.
    """
    made = {"n_words": "bigint", "hit_spans": "array<bigint>", "item_ids": "array<string>"}
    kept = docs.select([c for c in docs.columns if c not in {*made, "n_hit", "contaminated"}])
    marked = kept.select("*", F.lit(0).cast("bigint").alias("n_words"), *(F.array().cast(made[c]).alias(c) for c in ("hit_spans", "item_ids")))
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    for part in range(parts):
        own = benchmark if parts == 1 else benchmark.where(F.pmod(F.xxhash64(item, item_text), F.lit(parts)) == part)
        rows = own.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).toArrow()
        words = find_words(*text_buffer(rows.column("text").combine_chunks()))
        different, place = np.unique(words.hashes, return_inverse=True)
        ranks = np.empty(len(different), np.int64)
        ranks[np.argsort(word_counts(docs, different, text), kind="stable")] = np.arange(len(different))
        index = index_windows(rows.column("item").to_pylist(), words.hashes, words.bounds, ranks[place], window_words)
        marked = _mark(marked, index, text)
        if parts > 1:
            marked = materialize(marked, "contamination")
    # Taking each bound minus the result so far leaves the sum of end - start.
    marked = marked.withColumn("n_hit", F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda so_far, bound: bound - so_far))
    return marked.withColumn("contaminated", F.when(F.col("n_hit") > 0, F.col("n_hit") / F.col("n_words") >= min_share).otherwise(False))


def clean_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options: object) -> DataFrame:
    """The documents that are not contaminated, with their own columns unchanged."""
    others: Sequence[str] = [c for c in docs.columns if c != text]
    packed = docs.select(F.struct(*others).alias("row") if others else F.lit(None).cast("struct<x:int>").alias("row"), F.col(text).alias("text"))
    marked = mark_contamination(packed, benchmark, "text", **options)
    return marked.where(~F.col("contaminated")).select(*(F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns))
