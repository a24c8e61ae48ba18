"""Find structural faults in conversations and the cheapest edits that mend them.

A sound conversation is empty, or has an optional system turn followed by pairs
of user and assistant turns. A row may be kept, given another role or deleted,
and empty turns may be inserted. Each place in a conversation together with
what may come next is a node of a graph, and each edit leads from node to node:

1. A pass from the last row to the first gives every node the least cost of
   what remains to be edited. Arcs that keep to it are optimal.
2. Nodes are ranked by the edits that follow them, first by one edit, then by
   2, 4, 8 and 16. Each rank combines the rank of a node with that of the node
   that its doubled pointer leads to, so it orders nodes by their audits.
3. The least-ranked arcs make the path. The doubled pointers lead along it in long
   steps, for all conversations of a task at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; an undeleted row whose text breaks off costs as much as an inserted one.
DELETE_COST, RENAME_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
#: Edits by their initials in ASCII order; their places are their ranks. Rank 0 is the end.
EDITS = "DIKR"
DELETE, INSERT, KEEP, RENAME = 1, 2, 3, 4
DOUBLINGS = 4  # ranks reach 2 ** 4 edits ahead

# What may come next: 0 anything that starts a conversation, 1 a user turn after the system
# turn, 2 an assistant turn, 3 a user turn or the end. The table gives the state after a turn
# of each role (none, system, user, assistant), or -1.
AFTER = np.array([[-1, 1, 2, -1], [-1, -1, 2, -1], [-1, -1, -1, 3], [-1, -1, 2, -1]])
# The only turn that can be inserted or renamed to, and the state after it.
FORCED = np.array([2, 2, 3, 2])
INSERTED_ROLE = {2: "user", 3: "assistant"}
AT_END = np.array([0, 1 << 40, 1 << 40, 0])

OTHER, SYSTEM, USER, ASSISTANT = range(4)
SPACES = "\t\n\x0b\x0c\r "

REPAIR = (
    "conv_id long, position long, role string, text string, "
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
#: Mended turns are handed on in batches of about this size.
BATCH_BYTES, ROW_BYTES = 4 << 20, 100


@dataclass
class Rows:
    """Compact facts of the rows of many conversations, each conversation on end.

    ``bounds`` holds the row range of conversation i at i and i + 1.
    """

    bounds: np.ndarray
    roles: np.ndarray
    blank: np.ndarray
    duplicate: np.ndarray
    truncated: np.ndarray


@dataclass
class Edits:
    costs: np.ndarray
    audits: list[str]
    # New role of each row: the state after it if renamed, 0 if kept, -1 if deleted.
    actions: np.ndarray
    # Conversation and row (or its end) -> roles of the turns inserted before it.
    inserted: dict[tuple[int, int], list[str]]


def _closed(costs: np.ndarray) -> np.ndarray:
    """Least costs per state when turns may be inserted first (two lead through all states)."""
    once = np.minimum(costs, INSERT_COST + costs[:, FORCED])
    return np.minimum(once, INSERT_COST + once[:, FORCED])


def remaining_costs(rows: Rows) -> np.ndarray:
    """For each node, the least cost of editing from there to the end.

    Conversation i has one more place than rows, so its places start at ``bounds[i] + i``.
    """
    count = len(rows.bounds) - 1
    lengths = np.diff(rows.bounds)
    costs = np.empty((int(rows.bounds[-1]) + count, 4), np.int64)
    longest_first = np.argsort(-lengths, kind="stable")
    at_least = np.searchsorted(-lengths[longest_first], -np.arange(1, lengths.max(initial=0) + 1), "right")
    ends = rows.bounds[1:] + np.arange(count)
    costs[ends] = _closed(np.broadcast_to(AT_END, (count, 4)))
    for back, active in enumerate(at_least, 1):
        which = longest_first[:active]
        row, place = rows.bounds[which + 1] - back, ends[which] - back
        later = costs[place + 1]
        best = later + DELETE_COST
        sound = ~(rows.blank[row] | rows.duplicate[row])
        extra = TRUNCATED_COST * rows.truncated[row][:, None]
        after = AFTER[:, rows.roles[row]].T
        keep = np.where(after >= 0, np.take_along_axis(later, np.maximum(after, 0), 1), 1 << 40) + extra
        rename = later[:, FORCED] + RENAME_COST + extra
        best = np.where(sound[:, None], np.minimum(best, np.minimum(keep, rename)), best)
        costs[place] = _closed(best)
    return costs


def optimal_steps(rows: Rows, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each node's least optimal edit and the node it leads to; nodes are numbered 4 * place + state."""
    count = len(rows.bounds) - 1
    places = len(costs)
    row_of = np.arange(places) - np.repeat(np.arange(count), np.diff(rows.bounds) + 1)
    last = np.zeros(places, bool)
    last[rows.bounds[1:] + np.arange(count)] = True
    row_of[last] = 0  # any row: masked below
    following = np.minimum(np.arange(places) + 1, places - 1)

    def fact(values: np.ndarray) -> np.ndarray:
        return values[row_of] if len(values) else np.zeros(places, values.dtype)

    state = np.arange(4)
    later = costs[following]
    usable = ~last & ~(fact(rows.blank) | fact(rows.duplicate))
    extra = (TRUNCATED_COST * fact(rows.truncated))[:, None]
    after = AFTER[:, fact(rows.roles)].T
    options = {
        DELETE: (~last[:, None] & (later + DELETE_COST == costs), 4 * following[:, None] + state),
        INSERT: (costs[:, FORCED] + INSERT_COST == costs, 4 * np.arange(places)[:, None] + FORCED),
        KEEP: (
            usable[:, None] & (after >= 0) & (np.take_along_axis(later, np.maximum(after, 0), 1) + extra == costs),
            4 * following[:, None] + np.maximum(after, 0),
        ),
        RENAME: (usable[:, None] & (later[:, FORCED] + RENAME_COST + extra == costs), 4 * following[:, None] + FORCED),
    }
    ranks = np.zeros((places, 4), np.int64)
    targets = 4 * np.arange(places)[:, None] + state  # the end leads to itself
    for edit in sorted(options, reverse=True):
        optimal, target = options[edit]
        ranks = np.where(optimal, edit, ranks)
        targets = np.where(optimal, target, targets)
    return ranks.ravel(), targets.ravel()


def cheapest_edits(rows: Rows) -> Edits:
    """The cheapest edits of each conversation; of equally cheap ones those whose initials come first."""
    count = len(rows.bounds) - 1
    costs = remaining_costs(rows)
    rank, target = optimal_steps(rows, costs)
    ranks, pointers = [rank], [target]
    for k in range(DOUBLINGS):
        ahead = pointers[-1]
        ranks.append(ranks[-1] * 5 ** (1 << k) + ranks[-1][ahead])
        pointers.append(ahead[ahead])

    place_bounds = rows.bounds + np.arange(count + 1)
    actions = np.full(int(rows.bounds[-1]), -1, np.int8)
    inserted: dict[tuple[int, int], list[str]] = {}
    audits: list[list[str]] = [[] for _ in range(count)]
    at, which = 4 * place_bounds[:-1], np.arange(count)
    while True:
        going = ranks[-1][at] > 0
        at, which = at[going], which[going]
        if not len(at):
            break
        steps = at[:, None]
        for pointer in pointers[-2::-1]:  # halve the stride until every step is there
            steps = np.stack([steps, pointer[steps]], 2).reshape(len(at), -1)
        edits, after = rank[steps], target[steps] % 4
        letters = np.frombuffer(b"\0" + EDITS.encode(), np.uint8)[edits]
        for conv, part in zip(which.tolist(), letters):
            audits[conv].append(part.tobytes().rstrip(b"\0").decode())
        row = steps // 4 - which[:, None]
        actions[row[edits == KEEP]] = 0
        actions[row[edits == RENAME]] = after[edits == RENAME]
        for i, j in zip(*np.nonzero(edits == INSERT)):
            inserted.setdefault((int(which[i]), int(row[i, j])), []).append(INSERTED_ROLE[int(after[i, j])])
        at = pointers[-1][at]
    return Edits(costs[place_bounds[:-1], 0], ["".join(parts) for parts in audits], actions, inserted)


def _repeats(conv: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which rows have the content of an earlier row of their conversation."""
    order = np.lexsort((codes, conv))
    repeated = np.zeros(len(conv), bool)
    repeated[order[1:]] = (codes[order[1:]] == codes[order[:-1]]) & (conv[order[1:]] == conv[order[:-1]])
    return repeated


def _gaps(turns: pa.Array, conv: np.ndarray, count: int) -> np.ndarray:
    """How many numbers are missing between the least and greatest turn of each conversation."""
    owner, turns = conv[turns.is_valid().to_numpy(zero_copy_only=False)], turns.drop_null().to_numpy()
    new = np.ones(len(turns), bool)
    new[1:] = (turns[1:] != turns[:-1]) | (owner[1:] != owner[:-1])
    first, stop = (np.searchsorted(owner, np.arange(count), side) for side in ("left", "right"))
    gaps, some = np.zeros(count, np.int64), stop > first
    gaps[some] = turns[stop[some] - 1] - turns[first[some]] + 1 - np.bincount(owner[new], minlength=count)[some]
    return gaps


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mend all conversations of a partition, whose facts come before all texts."""
    facts, head = [], None
    for batch in batches:
        split = int(np.searchsorted(batch.column("part").to_numpy(), 1))
        if split:
            facts.append(batch.slice(0, split).select(["conv_id", "turn", "code", "kind"]))
        if split < batch.num_rows:
            head = batch.slice(split)
            break
    if not facts:
        return
    table = pa.Table.from_batches(facts)
    ids = np.unique(table.column("conv_id").to_numpy())
    table = table.filter(pc.greater_equal(table.column("kind"), 0)).combine_chunks()
    conv, kind = np.searchsorted(ids, table.column("conv_id").to_numpy()), table.column("kind").to_numpy()
    roles, blank, cut = kind & 3, (kind & 4) > 0, (kind & 8) > 0
    duplicate = ~blank & _repeats(conv, table.column("code").to_numpy())
    truncated = ~blank & ~duplicate & cut
    bounds = np.searchsorted(conv, np.arange(len(ids) + 1))
    edits = cheapest_edits(Rows(bounds, roles, blank, duplicate, truncated))
    follows = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    legal = np.array([[(a, b) in follows for b in range(4)] for a in range(4)])[roles[:-1], roles[1:]]
    illegal = (conv[1:] == conv[:-1]) & ~legal

    def count(flags: np.ndarray, owners: np.ndarray = conv) -> list[int]:
        return np.bincount(owners[flags], minlength=len(ids)).tolist()

    turns = table.column("turn").combine_chunks()
    reports = zip(
        ids.tolist(), _gaps(turns, conv, len(ids)).tolist(), count(blank), count(duplicate), count(truncated), count(illegal, conv[1:]), edits.costs.tolist(), edits.audits
    )
    rows, held = [], 0
    stream = _texts(head, batches)
    for at, (conv_id, *report) in enumerate(reports):
        rows.append((conv_id, 0, None, None, *report))
        held, position = held + ROW_BYTES, 0
        for row in range(bounds[at], bounds[at + 1] + 1):
            turns_here = [(role, "") for role in edits.inserted.get((at, row), ())]
            if row < bounds[at + 1]:
                role, text = next(stream)
                if edits.actions[row] >= 0:
                    turns_here.append((INSERTED_ROLE.get(int(edits.actions[row]), role), text))
            for role, text in turns_here:
                position += 1
                rows.append((conv_id, position, role, text, *[None] * len(report)))
                held += ROW_BYTES + len(text)
            if held > BATCH_BYTES:
                yield _record_batch(rows)
                rows, held = [], 0
    if rows:
        yield _record_batch(rows)


def _texts(head: pa.RecordBatch | None, rest: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    while head is not None:
        yield from zip(head.column("role").to_pylist(), head.column("text").to_pylist())
        head = next(rest, None)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in REPAIR.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows), fields)], names=[name for name, _ in fields])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the mended turns that follow each report into a digest of their lines."""
    report, running = None, hashlib.sha256()
    for batch in batches:
        done = []
        positions, roles, texts = (batch.column(c).to_pylist() for c in ("position", "role", "text"))
        for row, position in enumerate(positions):
            if position == 0:
                if report is not None:
                    done.append((report, running.hexdigest()))
                report, running = batch.slice(row, 1), hashlib.sha256()
            else:
                running.update(f"{chr(10) if position > 1 else ''}{roles[row]}:{texts[row]}".encode())
        yield from _with_digests(done)
    if report is not None:
        yield from _with_digests([(report, running.hexdigest())])


def _with_digests(done: list[tuple[pa.RecordBatch, str]]) -> Iterator[pa.RecordBatch]:
    if done:
        table = pa.Table.from_batches([report for report, _ in done]).drop_columns(["position", "role", "text"])
        yield from table.append_column("repaired_sha256", pa.array([digest for _, digest in done])).combine_chunks().to_batches()


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its report and ``repaired_sha256``, a digest of its mended turns as lines ``role:text``.

    Takes the result of :func:`repair_conversations` as it is, since it relies on the order of its rows.
    """
    kept = [f for f in REPAIR.split(", ") if f.split()[0] not in ("position", "role", "text")]
    return repaired.mapInArrow(_digest, ", ".join([*kept, "repaired_sha256 string"]))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults and cheapest edits, followed by its turns after these edits.

    ``turns`` has ``conv_id`` and ``turn`` (whole numbers), ``role`` and ``text``; ``conversations``
    may name further ``conv_id`` that have no rows left. Rows are taken by ``turn``, nulls first, and
    by content where that ties. A null role or text counts as empty, rows without ``conv_id`` are left
    out, and further columns are ignored.

    The row with ``position`` 0 is the report. ``gaps`` counts missing turn numbers. ``blank``,
    ``duplicate`` and ``truncated`` count rows by their first fault: no content, an earlier row with
    the same role and text, or a text that doesn't end in a full stop, exclamation or question mark.
    ``illegal`` counts neighbours that can't follow each other. ``audit`` has one letter per edit: Keep,
    Rename the role, Delete (a must for blank and duplicate rows) or Insert an empty turn; ``cost`` is
    their cost. A conversation without rows has zeros and an empty audit. The rows from ``position`` 1
    on have the mended turns' ``role`` and ``text``.

    Every row is shuffled twice, as a few bytes of facts and with its text. A task reads all facts
    first and decides all edits, and then lets the texts stream past: its memory holds a few hundred
    bytes a row, but no texts. A conversation is read by one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    initial = F.left(role, F.lit(1))
    number = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    kind = number + F.when(last == "", 4).otherwise(0) + F.when(last.isin(".", "!", "?"), 0).otherwise(8)
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        # 60 bits tell the contents of one conversation apart.
        F.conv(F.substring(digest, 1, 15), 16, 10).cast("long").alias("code"),
        kind.cast("int").alias("kind"),
        role.alias("role"),
        text.alias("text"),
    )
    nothing = F.lit(None).cast("string")
    copies = F.array(
        F.struct(F.lit(0).alias("part"), nothing.alias("role"), nothing.alias("text")), F.struct(F.lit(1).alias("part"), F.col("role"), F.col("text"))
    )
    stream = rows.select("conv_id", "turn", "code", "kind", F.inline(copies))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        stream = stream.unionByName(ids.select("conv_id", F.lit(0).alias("part"), F.lit(-1).alias("kind")), allowMissingColumns=True)
    ordered = stream.repartition("conv_id").sortWithinPartitions("part", "conv_id", "turn", "code")
    return ordered.mapInArrow(_repair, REPAIR)
