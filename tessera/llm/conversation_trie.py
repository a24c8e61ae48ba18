"""The trie of all conversation beginnings: what conversations share, and what sharing saves.

Every distinct sequence of first turns is a node. A conversation becomes the
string of its turns' codes, and the strings are sorted over range shards. Each
shard numbers its own codes and grows a ternary search tree from them. It
inserts the median string first, then the medians of both halves and so on,
which keeps the searches among siblings short. One backward pass adds members,
leaves and savings up the tree.

Only nodes on the path of a shard's first or last string can go on in a
neighbouring shard. Their partial sums are merged by key, and then passed up
among themselves. A beginning that very many conversations share is thus
spread over as many shards as they fill.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.joins import broadcast_if_small
from tessera.session import materialize

#: A turn's code: twelve bytes of a digest of role and text, then the text's length in four.
CODE_BYTES = 16
#: Turns and conversations that one search tree takes in, which bounds a task's memory.
TREE_TURNS = 200_000

NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: Nodes that may go on in other shards have a key; so do the parents that are such nodes.
SHARD_NODE = f"{NODE}, key binary, parent_key binary, shard long, place long, chars long, ends string"


def turn_strings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, the codes of its turns on end."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    code = F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))
    coded = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", code.alias("code")).alias("at"))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
        coded = coded.unionByName(ids, allowMissingColumns=True)
    in_order = F.transform(F.sort_array(F.collect_list("at")), lambda at: at.code)
    return coded.groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("turns"))


class SearchTree:
    """A ternary search tree over strings of small numbers; node 0 is the root of all strings."""

    def __init__(self) -> None:
        self.symbol, self.low, self.high, self.first = [-1], [0], [0], [0]
        self.parent, self.chars = [0], [0]

    def _add(self, parent: int, symbol: int, chars: int) -> int:
        for values, value in ((self.symbol, symbol), (self.low, 0), (self.high, 0), (self.first, 0), (self.parent, parent), (self.chars, chars)):
            values.append(value)
        return len(self.symbol) - 1

    def insert(self, string: list[int], lengths: list[int]) -> int:
        """Insert a string and return its last node."""
        at = 0
        for symbol, chars in zip(string, lengths):
            found = self.first[at]
            if not found:
                found = self.first[at] = self._add(at, symbol, chars)
            while self.symbol[found] != symbol:
                side = self.low if symbol < self.symbol[found] else self.high
                if not side[found]:
                    side[found] = self._add(at, symbol, chars)
                found = side[found]
            at = found
        return at

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.parent[nodes[-1]])
        return nodes[::-1]


def _medians(count: int) -> Iterator[int]:
    """All numbers below ``count``, the middle one first, then the middles of both halves and so on."""
    ranges = [(0, count)]
    while ranges:
        start, stop = ranges.pop()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            ranges += [(middle + 1, stop), (start, middle)]


def _path_keys(string: bytes) -> list[bytes]:
    """A key for each beginning of the string, the empty one first."""
    running, keys = hashlib.sha256(), []
    for at in range(0, len(string) + 1, CODE_BYTES):
        keys.append(running.copy().digest()[:16])
        running.update(string[at : at + CODE_BYTES])
    return keys


def _shard_nodes(strings: list[bytes], ids: np.ndarray, shard: int) -> pa.RecordBatch:
    """All nodes of one shard of sorted strings, given with the ids of their conversations."""
    starts = [i for i in range(len(strings)) if not i or strings[i] != strings[i - 1]]
    stops = starts[1:] + [len(strings)]
    distinct = [strings[i] for i in starts]
    data = b"".join(distinct)
    codes = np.unique(np.frombuffer(data, f"S{CODE_BYTES}"), return_inverse=True)[1].tolist()
    lengths = np.frombuffer(data, ">u4")[3::4].tolist()
    offsets = np.cumsum([0] + [len(s) // CODE_BYTES for s in distinct]).tolist()

    tree, last_nodes = SearchTree(), [0] * len(distinct)
    for i in _medians(len(distinct)):
        part = slice(offsets[i], offsets[i + 1])
        last_nodes[i] = tree.insert(codes[part], lengths[part])
    ends = dict(zip(last_nodes, zip(starts, stops)))
    first, last = tree.path(last_nodes[0]), tree.path(last_nodes[-1])
    keys = dict(zip(first, _path_keys(distinct[0]))) | dict(zip(last, _path_keys(distinct[-1])))
    places = {node: place for place, node in enumerate(dict.fromkeys(first + last))}

    size = len(tree.symbol)
    smallest, members = [1 << 63] * size, [0] * size
    children, leaves, saved, depth = [0] * size, [0] * size, [0] * size, [0] * size
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    for node in range(size - 1, -1, -1):  # children come after their parents
        if node in ends:
            start, stop = ends[node]
            members[node] += stop - start
            smallest[node] = min(smallest[node], int(ids[start]))
        up = tree.parent[node]
        if node:
            members[up] += members[node]
            smallest[up] = min(smallest[up], smallest[node])
        if node not in keys:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * tree.chars[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    joined = {node: ",".join(map(str, ids[start:stop].tolist())) for node, (start, stop) in ends.items()}
    rows = range(size)
    known = [node and tree.parent[node] not in keys for node in rows]
    columns = [
        smallest,
        depth,
        [smallest[tree.parent[node]] if known[node] else None for node in rows],
        members,
        children,
        leaves,
        saved,
        [None if node in keys else hashlib.sha256(joined[node].encode()).hexdigest() if node in joined else NO_ENDS for node in rows],
        [keys.get(node) for node in rows],
        [keys.get(tree.parent[node]) if node else None for node in rows],
        [shard] * size,
        [places.get(node) for node in rows],
        tree.chars,
        [joined.get(node) if node in keys else None for node in rows],
    ]
    kinds = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary()] + [pa.int64()] * 3 + [pa.string()]
    names = [field.split()[0] for field in SHARD_NODE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _grow(batches: Iterator[pa.RecordBatch], tree_turns: int) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into shards of bounded size and give the nodes of each."""
    shard = TaskContext.get().partitionId() << 32
    strings, ids, turns = [], [], 0
    for batch in batches:
        for string, conv in zip(batch.column("turns").to_pylist(), batch.column("conv_id").to_pylist()):
            strings.append(string)
            ids.append(conv)
            turns += 1 + len(string) // CODE_BYTES
            if turns >= tree_turns:
                yield _shard_nodes(strings, np.array(ids), shard)
                strings, ids, turns, shard = [], [], 0, shard + 1
    if strings:
        yield _shard_nodes(strings, np.array(ids), shard)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key of its lists of ids, joined in order; the lists are never held together."""
    key, running = None, None
    for batch in batches:
        done = []
        for at, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if at == key:
                running.update(b",")
            else:
                if running:
                    done.append((key, running.hexdigest()))
                key, running = at, hashlib.sha256()
            running.update(ends.encode())
        yield _digests(done)
    if running:
        yield _digests([(key, running.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["key", "ends_sha256"])


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the sums of merged nodes, which come with descendants before their ancestors."""
    below: dict[int, tuple[int, int, int]] = {}  # depth -> children, leaves and savings waiting for their parent
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            count, leaves, saved = below.pop(row["depth"] + 1, (0, 0, 0))
            row["n_children"] += count
            row["n_leaves"] = row["n_leaves"] + leaves if row["n_children"] else 1
            row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["chars"]
            siblings = below.get(row["depth"], (0, 0, 0))
            below[row["depth"]] = (siblings[0] + 1, siblings[1] + row["n_leaves"], siblings[2] + row["saved_tokens"])
        yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tree_turns: int = TREE_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations, with what hangs below it.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; ``conversations``
    may add a ``conv_id`` for conversations without turns, which end at the root. Turns are
    ordered by ``turn``, nulls first, and by content where that ties. A null role or text counts as
    empty. Repeated rows are repeated turns, rows without ``conv_id`` are left out, and further
    columns are ignored. No conversation gives no row.

    Columns: ``conv_id``, the smallest member, which with ``depth`` identifies the node;
    ``parent_conv_id``, that of the parent (null for the root); ``n_convs``, its members;
    ``n_children``; ``n_leaves``, the childless nodes from here down; ``saved_tokens``, the
    characters that are stored once instead of for each member, from here down; and
    ``ends_sha256``, a digest of the ascending ids of the conversations that end here.

    Memory: one search tree of about ``tree_turns`` turns at a time. All nodes that shards share pass through
    one task, at most two paths a shard; so does the list of ids that end in one node, in pieces,
    since its digest can only be taken in order.
    """
    strings = materialize(turn_strings(turns, conversations), "turn-strings")
    order = ["turns", "conv_id"]
    sorted_strings = strings.repartitionByRange(*order).sortWithinPartitions(*order)
    nodes = materialize(sorted_strings.mapInArrow(partial(_grow, tree_turns=tree_turns), SHARD_NODE), "trie-nodes")

    shared = nodes.where(F.col("key").isNotNull())
    merged = shared.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"),
        F.first("depth").alias("depth"),
        F.first("chars").alias("chars"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.min(F.struct("shard", "place")).alias("first_place"),
    )
    last_first = merged.repartition(1).sortWithinPartitions(F.col("first_place").desc()).drop("first_place")
    complete = last_first.mapInArrow(_pass_up, last_first.schema)
    ends = shared.where(F.col("ends").isNotNull()).select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    digests = ends.drop("shard").mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    complete = materialize(complete.join(digests, "key", "left").fillna(NO_ENDS, "ends_sha256"), "trie-shared-nodes")

    columns = [field.split()[0] for field in NODE.split(", ")]
    inner = nodes.where(F.col("key").isNull()).select(*columns, "parent_key")
    every = inner.unionByName(complete.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns, "parent_key"))
    parents = broadcast_if_small(complete.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent")))
    found = F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id")
    return every.join(parents, "parent_key", "left").select(*[found if c == "parent_conv_id" else c for c in columns])
