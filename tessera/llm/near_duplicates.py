"""Join documents whose word n-gram sets are similar, and group them into classes.

MinHash signatures are cut into bands, and documents that agree on a whole band
meet in a bucket. There their full n-gram sets are compared, so every reported
link is exact; banding only decides which pairs are looked at. Texts with equal
words are one node from the start. A large bucket is split into blocks whose
pairs are compared by separate tasks, and only counts and one membership per
document leave a task, never the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.joins import broadcast_if_small
from tessera.llm.text_blocks import blocks, find_words, mix, ngram_hashes, text_buffer
from tessera.session import materialize

#: A task compares at most about this many documents, or n-grams, with as many others.
BLOCK_MEMBERS = 2_000
BLOCK_NGRAMS = 4_000_000


def choose_bands(similarity: float, recall: float, max_hashes: int = 160) -> tuple[int, int]:
    """Bands and rows a band: the most selective layout that finds pairs of this similarity with this recall."""
    for rows in range(12, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= max_hashes:
            return bands, rows
    return max_hashes, 1


def _ngram_ranges(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First n-gram and number of n-grams of each text; a text of fewer words has one."""
    words = np.diff(bounds)
    return bounds[:-1], np.where(words > 0, np.maximum(words - n + 1, 1), 0)


def text_ngrams(words: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """One n-gram hash at each word; those of texts under n words cover the whole text."""
    out = np.zeros(len(words), np.uint64)
    full = ngram_hashes(words, n)
    out[: len(full)] = full
    for text in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < n)):
        own = words[bounds[text] : bounds[text + 1]]
        out[bounds[text]] = ngram_hashes(own, len(own))[0] ^ np.uint64(len(own))
    return out


def signatures(docs: DataFrame, key: str, text: str, n: int, bands: int, rows: int) -> DataFrame:
    """Each document's ``node`` (a digest of its words, null if it has none), n-gram count and band hashes."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, bands * rows, np.uint64) | np.uint64(1)
    schema = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("doc"), F.lit(None).cast("binary").alias("node"), F.lit(0).alias("size"), F.array().cast("array<long>").alias("bands")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = find_words(*text_buffer(block.column("text")))
            starts, sizes = _ngram_ranges(words.bounds, n)
            grams = np.append(text_ngrams(words.hashes, words.bounds, n), np.uint64(0))
            some = np.flatnonzero(sizes)
            edges = np.stack([starts[some], starts[some] + sizes[some]], 1).ravel()
            made = np.zeros((block.num_rows, bands), np.uint64)
            for number, factor in enumerate(factors if len(some) else []):
                band = number // rows
                made[some, band] = mix(made[some, band] * np.uint64(31) + np.minimum.reduceat(grams * factor, edges)[::2] + np.uint64(band))
            nodes = [hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(words.bounds, words.bounds[1:])]
            hashes = pa.ListArray.from_arrays(pa.array(np.arange(block.num_rows + 1) * bands, pa.int32()), pa.array(made.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([block.column("key"), block.column("doc"), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int32()), hashes], schema.names)

    return docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("doc"), F.col(text).alias("text")).mapInArrow(run, schema)


def _ngram_sets(docs: DataFrame, key: str, text: str, nodes: DataFrame, n: int) -> DataFrame:
    """The distinct n-grams of one document of every node."""
    texts = docs.select(F.xxhash64(key, text).alias("doc"), F.col(text).alias("text")).join(broadcast_if_small(nodes), "doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = find_words(*text_buffer(block.column("text")))
            starts, sizes = _ngram_ranges(words.bounds, n)
            grams = text_ngrams(words.hashes, words.bounds, n)
            sets = [np.unique(grams[a : a + size]).tobytes() for a, size in zip(starts, sizes)]
            yield pa.RecordBatch.from_arrays([block.column("node"), block.column("copies"), block.column("bands"), pa.array(sets, pa.binary())], ["node", "copies", "bands", "ngrams"])

    return texts.select("node", "copies", "bands", "text").mapInArrow(run, "node binary, copies long, bands array<long>, ngrams binary")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two sets.

    Elements in few sets add to those pairs one by one; the others go through a
    product of 0/1 matrices, a slice of elements at a time.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    spread = np.diff(np.append(starts, len(values)))
    common = np.zeros((len(sets), len(sets)), np.int64)
    for size in range(2, 9):
        at = starts[spread == size]
        for a in range(size if len(at) else 0):
            for b in range(a + 1, size):
                np.add.at(common, (owner[at + a], owner[at + b]), 1)
    common += common.T
    many = np.flatnonzero(spread > 8)
    for low in range(0, len(many), 4096):
        part = many[low : low + 4096]
        held = np.zeros((len(sets), len(part)), np.float32)
        for column, element in enumerate(part):
            held[owner[starts[element] : starts[element] + spread[element]], column] = 1
        common += (held @ held.T).astype(np.int64)
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def _compare(similarity: float):
    """Compare the members of one bucket, or of two of its blocks with each other."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        nodes = group.column("node").to_pylist()
        first = [i for i, node in enumerate(nodes) if not i or node != nodes[i - 1]]  # repeated rows have the same node
        group, nodes = group.take(first), [nodes[i] for i in first]
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("ngrams")]
        copies, block = group.column("copies").to_numpy(), group.column("block").to_numpy()
        band, low, high = (group.column(c)[0].as_py() for c in ("band", "low", "high"))
        common, sizes = shared_counts(sets), np.array([len(s) for s in sets])
        linked = common >= similarity * (sizes[:, None] + sizes[None] - common) - 1e-9
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= block[:, None] != block[None]
        # Pairs that meet in several buckets belong to that of their first common band.
        bands = np.array(group.column("bands").to_pylist(), np.int64)
        for earlier in range(band):
            linked &= bands[:, earlier][:, None] != bands[:, earlier][None]
        labels = np.arange(len(nodes))
        while True:
            near = np.where(linked, labels[None], len(nodes)).min(1, initial=len(nodes))
            better = np.minimum(labels, near)
            better = better[better]
            if (better == labels).all():
                break
            labels = better
        some = np.flatnonzero(linked.any(1))
        return pa.table({
            "node": pa.array([nodes[i] for i in some], pa.binary()),
            "near": pa.array([nodes[labels[i]] for i in some], pa.binary()),
            "links": pa.array((linked[some] @ copies).astype(np.int64)),
        })

    return run


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for the links between ``node`` and ``near``; a component is named by its least node.

    Every node takes the least label around it and then that label's own label,
    until none changes. Each turn is staged, so a lost executor costs one turn.
    """
    both = materialize(edges.select("node", "near").unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct(), "links")
    labels = materialize(both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("component")), "components")
    while True:
        around = both.join(labels.withColumnRenamed("node", "near"), "near").groupBy("node").agg(F.min("component").alias("around"))
        onward = labels.select(F.col("node").alias("component"), F.col("component").alias("onward"))
        turned = labels.join(around, "node").join(onward, "component")
        turned = turned.select("node", F.least("component", "around", "onward").alias("component"), (F.least("around", "onward") < F.col("component")).alias("changed"))
        turned = materialize(turned, "components")
        labels = turned.drop("changed")
        if turned.where("changed").isEmpty():
            return labels


def _classify(docs: DataFrame, key: str, text: str, n: int = 5, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Each document's ``key``, ``doc``, ``component``, ``links`` and ``copies``; the last three are null without words.

    Two documents are linked if the Jaccard similarity of their sets of ``n``
    words in a row is at least ``similarity``. ``recall`` is the share of pairs
    exactly at the limit that banding finds; closer pairs are found more
    surely. A text of fewer than ``n`` words is one n-gram.
    """
    bands, rows = choose_bands(similarity, recall)
    all_docs = materialize(signatures(docs, key, text, n, bands, rows), "signatures")
    nodes = materialize(all_docs.where("node is not null").groupBy("node").agg(F.min("doc").alias("doc"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands")), "nodes")
    places = nodes.select("node", "size", F.posexplode("bands").alias("band", "bucket"))
    met = places.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"), F.sum(F.col("size").cast("long")).alias("ngrams"), F.min("band").alias("band"), F.bit_xor(F.xxhash64("node")).alias("who"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("who_else")
    )
    # Of buckets with the same members, the one of the lowest band stands for all.
    met = met.where("members > 1").groupBy("members", "ngrams", "who", "who_else").agg(F.min(F.struct("band", "bucket")).alias("first"))
    n_blocks = F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("ngrams") / BLOCK_NGRAMS))
    met = met.select("first.bucket", n_blocks.cast("int").alias("blocks"))
    members = materialize(places.drop("size").join(broadcast_if_small(met), "bucket").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "members")
    candidates = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "doc", "copies", "bands")
    sets = _ngram_sets(docs, key, text, candidates, n)
    # A block meets every block of its bucket, itself included.
    other = members.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    other = other.select("node", "bucket", "band", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    compared = other.join(sets, "node").groupBy("bucket", "low", "high").applyInArrow(_compare(similarity), "node binary, near binary, links long")
    compared = materialize(compared, "compared")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies").join(links, "node", "left").join(connected_components(compared), "node", "left")
    known = known.select("node", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "node").alias("component"))
    return materialize(all_docs.select("key", "doc", "node").join(known, "node", "left"), "placed")


def similarity_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: float) -> DataFrame:
    """One row a document: its key, ``class_id``, ``n_links`` and ``n_copies``.

    Documents are linked as ``_classify`` says, with its options; linked documents, directly or
    through others, form a class, named by its least key. ``n_links`` counts
    the documents linked to this one, ``n_copies`` those with the same words,
    itself included. Texts without words, null ones included, are linked to
    nothing and have their own key as class.
    """
    placed = _classify(docs, key, text, **options)
    names = placed.where("component is not null").groupBy("component").agg(F.min("key").alias("class_id"))
    named = placed.join(names, "component", "left")
    return named.select(
        F.col("key").alias(key),
        F.coalesce("class_id", "key").alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("n_copies"),
    )


def keep_first_of_class(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: float) -> DataFrame:
    """The documents without all but one of each class, the one with the least key.

    Documents without words all stay. Of rows that repeat key and text, one stays.
    """
    placed = _classify(docs, key, text, **options).where("component is not null")
    first = placed.groupBy("component").agg(F.min(F.struct("key", "doc")).alias("first"))
    others = placed.join(first, "component").where("doc <> first.doc").select("doc").distinct()
    name = "".join(docs.columns) + "_doc"  # longer than any column's name, so it replaces none
    marked = docs.withColumn(name, F.xxhash64(key, text))
    kept = marked.join(broadcast_if_small(others.withColumnRenamed("doc", name)), name, "left_anti")
    if not placed.groupBy("doc").count().where("count > 1").isEmpty():
        kept = kept.where(F.col(text).isNull()).unionByName(kept.where(F.col(text).isNotNull()).dropDuplicates([name]))
    return kept.select(docs.columns)
