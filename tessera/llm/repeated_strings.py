"""Find every byte that lies in a long string occurring twice in a corpus.

This follows suffix sorting by bucket refinement. Strings start in buckets by
one ``GRAM`` of their bytes; a bucket is refined by identifiers of what stands at
other offsets around it, and the refined buckets are refined again in the same
way. Identifiers are content hashes, so tasks agree on them without a global sort.

Not every suffix is shuffled. Each string of ``length`` bytes has an anchor:
its gram with the least hash. Equal strings have equal anchors, so only anchors
are sent out. An anchor alone in its bucket rules out all strings around it.
Anchors whose surroundings are equal as a whole are decided by counting. Only
for the rest are the surrounding bytes compared, by refinement: ranges of strings
are halved until all of a range's strings are known to occur once or again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.joins import broadcast_if_small
from tessera.llm.text_blocks import all_gram_hashes, blocks, hash_spans, mix, runs, text_buffer
from tessera.session import materialize

#: Bytes of the first buckets, and of the strings looked for.
GRAM = 25
LENGTH = 200

#: Positions handled at once; they must fit the low bits of a hash.
_SEGMENT = 2 << 20
_PLACE = np.uint64((1 << 23) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes within texts, with the strings that share each.

    Returns the anchors' bucket identifiers, an identifier of their whole
    surroundings (from the first string's start to the last one's end), those
    surroundings' starts and ends, and the anchors' own starts.
    """
    found: list[tuple[np.ndarray, ...]] = []
    last = np.repeat(offsets[1:], np.diff(offsets)) - length  # of starts in each byte's text
    span = length - GRAM + 1
    for base in range(0, max(len(data) - length + 1, 0), _SEGMENT):
        part = data[base : base + _SEGMENT + length - 1]
        grams = all_gram_hashes(part, GRAM)
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < span:  # the least of each span, by doubling what is covered
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        starts = np.flatnonzero(np.arange(base, base + len(least)) <= last[base : base + len(least)])
        if not len(starts):
            continue
        at = (least[starts] & _PLACE).astype(np.int64)
        new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)))
        low, high = starts[new], starts[np.append(new[1:], len(starts)) - 1] + length
        around = mix(hash_spans(part, low, high) + (at[new] - low).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        found.append((grams[at[new]].view(np.int64), around.view(np.int64), low + base, high + base, at[new] + base))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 5


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """``bucket``, ``around``, ``doc``, and ``low`` and ``size`` of the surroundings within the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, offsets = text_buffer(block.column("text"))
            bucket, around, low, high, _ = anchors(data, offsets, length)
            owner = np.searchsorted(offsets, low, "right") - 1
            doc = block.column("doc").to_numpy()[owner]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (bucket, around, doc, low - offsets[owner], (high - low).astype(np.int32))], ["bucket", "around", "doc", "low", "size"])

    return docs.mapInArrow(run, "bucket long, around long, doc long, low long, size int")


def _surroundings(docs: DataFrame, length: int) -> DataFrame:
    """The bytes around those anchors of each document that its column ``wanted`` lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, offsets = text_buffer(block.column("text"))
            bucket, around, low, high, at = anchors(data, offsets, length)
            edges = np.searchsorted(low, offsets)
            take = [a + np.flatnonzero(np.isin(around[a:b], wanted.values.to_numpy())) for a, b, wanted in zip(edges, edges[1:], block.column("wanted"))]
            take = np.concatenate(take)
            take = take[np.unique(around[take], return_index=True)[1]]
            parts = pa.array([data[a:b].tobytes() for a, b in zip(low[take], high[take])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(bucket[take]), pa.array(around[take]), pa.array((at - low)[take].astype(np.int32)), parts], ["bucket", "around", "at", "bytes"])

    return docs.select("text", "wanted").mapInArrow(run, "bucket long, around long, at int, bytes binary")


def _halves(parts: DataFrame, length: int) -> DataFrame:
    """Halve each range of strings, and identify the core and the extent of both halves.

    Strings go by their start relative to the anchor, from ``first`` to ``last``. The core is what all
    strings of a range share, the extent what they cover together. The strings near a text's
    end may be missing, so an extent is identified together with the strings it has.
    """
    middle = F.floor((F.col("first") + F.col("last")) / 2).cast("int")
    halves = F.array(F.struct("first", middle.alias("last")), F.struct((middle + 1).alias("first"), "last"))
    split = parts.where("first < last").withColumn("half", F.explode(halves)).select("bucket", "around", "at", "bytes", "half.*")
    low, high = F.greatest("first", -F.col("at")), F.least(F.col("last"), F.length("bytes") - F.col("at") - length)
    there = split.withColumn("low", low).withColumn("high", high).where("low <= high")

    def identify(first: str, last: str, start: Column, end: Column) -> Column:
        return F.xxhash64("bucket", first, last, F.substring("bytes", F.col("at") + start + 1, end - start))

    core = identify("first", "last", F.col("last"), F.col("first") + length)
    return there.withColumn("core", core).withColumn("extent", identify("low", "high", F.col("low"), F.col("high") + length))


def _refine(parts: DataFrame, length: int) -> DataFrame:
    """What the repeated strings of each surrounding cover, as ``skip`` and ``covered``.

    A range of strings whose core occurs once holds no repeated string. If its whole extent occurs again,
    all its strings do. Only ranges between these cases are halved, down to single strings, and only
    one of equal extents goes on, for the others to be compared with. Buckets of any size take
    this way, and no task needs a whole bucket.
    """
    ranges = parts.select("bucket", "around", "at", "bytes", F.lit(GRAM - length).alias("first"), F.lit(0).alias("last"))
    found = []
    for _ in range((length - GRAM).bit_length()):
        halves = _halves(ranges, length)
        extents = halves.groupBy("core", "extent").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("chosen"))
        extents = materialize(extents, "extents")
        open_cores = extents.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
        decided = extents.join(broadcast_if_small(open_cores.select("core", F.lit(True).alias("open")), 8), "core", "left").where("n > 1 or open")
        decided = broadcast_if_small(decided.select("extent", (F.col("n") > 1).alias("repeated"), F.when(F.col("open"), F.col("chosen")).alias("chosen")), 12)
        going_on = F.col("around") == F.col("chosen")
        ranges = materialize(halves.join(decided, "extent").withColumn("bytes", F.when(going_on, F.col("bytes"))), "string-ranges")
        found.append(ranges.where("repeated").select("around", (F.col("at") + F.col("low")).alias("start"), (F.col("at") + F.col("high") + length).alias("end")))
        ranges = ranges.where("bytes is not null and first < last")
        if ranges.isEmpty():
            break
    # All strings of a surrounding hold its anchor, so what the repeated ones cover has no gap.
    covered = (F.max("end") - F.min("start")).cast("int").alias("covered")
    return reduce(DataFrame.unionAll, found).groupBy("around").agg(F.min("start").cast("int").alias("skip"), covered)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For ``doc``, the ``spans`` (start, end) of bytes in strings that occur again, in order and apart.

    ``docs`` has ``doc``, an identifier, and ``text``.
    """
    found = _anchor_rows(docs, length)
    shared = found.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    known = materialize(found.join(broadcast_if_small(shared, 16), "bucket"), "anchors")
    kinds = materialize(known.groupBy("around").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc"), F.first("bucket").alias("bucket")), "surroundings")
    mixed = kinds.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    wanted = kinds.join(broadcast_if_small(mixed.select("bucket"), 8), "bucket").groupBy("doc").agg(F.collect_set("around").alias("wanted"))
    parts = materialize(_surroundings(docs.join(broadcast_if_small(wanted, size=F.size("wanted") * 8 + 40), "doc"), length), "surrounding-bytes")
    whole = kinds.where("n > 1").select("around", F.lit(0).alias("skip"), F.lit(None).cast("int").alias("covered"))
    partly = _refine(parts, length).join(kinds.where("n = 1").select("around"), "around")
    marked = known.join(whole.unionByName(partly.select("around", "skip", "covered")), "around")
    start = F.col("low") + F.col("skip")
    spans = marked.select("doc", F.struct(start.alias("start"), (start + F.coalesce("covered", "size")).alias("end")).alias("span"))
    gathered = spans.groupBy("doc").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    return gathered.withColumn("spans", _merge(F.col("spans")))


def _merge(spans: Column) -> Column:
    """Sorted spans with those joined that overlap or touch."""
    first = F.get(spans, F.lit(0))
    return F.aggregate(
        spans,
        F.struct(first.alias("open"), F.slice(spans, 1, 0).alias("done")),
        lambda so_far, span: F.when(
            span.start <= so_far.open.end,
            F.struct(F.struct(so_far.open.start.alias("start"), F.greatest(so_far.open.end, span.end).alias("end")).alias("open"), so_far.done.alias("done")),
        ).otherwise(F.struct(span.alias("open"), F.array_append(so_far.done, so_far.open).alias("done"))),
        lambda result: F.array_append(result.done, result.open),
    )


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Every document's key, ``n_bytes``, ``removed`` and ``kept``.

    A byte is removed if a string of ``length`` bytes around it also starts
    anywhere else in the texts, in the same one included; overlapping strings
    count, and strings never reach from one text into the next. ``removed``
    lists start and end of each run of removed bytes, in order. ``kept`` holds
    the remaining bytes; a character may be cut. A null text counts as empty.
    """
    if length < GRAM:
        raise ValueError(f"length must be {GRAM} or more")
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    spans = repeated_spans(rows.select("doc", "text"), length)
    joined = rows.join(broadcast_if_small(spans, size=F.size("spans") * 32 + 40), "doc", "left").select("key", "text", "spans")
    schema = joined.select("key", F.lit(0).cast("long").alias("n_bytes"), F.array().cast("array<long>").alias("removed"), F.lit(None).cast("binary").alias("kept")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, offsets = text_buffer(block.column("text"))
            removed, kept = [], []
            for row, found in enumerate(block.column("spans")):
                own = data[offsets[row] : offsets[row + 1]]
                if not found.is_valid:
                    removed.append([])
                    kept.append(own.tobytes())
                    continue
                pairs = found.values
                cover = np.zeros(len(own) + 1, np.int64)
                np.add.at(cover, pairs.field("start").to_numpy(), 1)
                np.add.at(cover, pairs.field("end").to_numpy(), -1)
                inside = np.cumsum(cover[:-1]) > 0
                removed.append(np.stack(runs(inside, np.zeros(0, np.int64)), 1).ravel())
                kept.append(own[~inside].tobytes())
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(np.diff(offsets)), pa.array(removed, pa.list_(pa.int64())), pa.array(kept, pa.binary())], schema.names)

    return joined.mapInArrow(run, schema).withColumnRenamed("key", key)
