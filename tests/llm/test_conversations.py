"""The conversation operators against plain versions, on small made-up chats."""

import random

import pytest
from conversation_models import repair, trie

from tessera.llm.conversation_repair import repair_conversations, repair_reports
from tessera.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, parent_key string"


def chats(seed, count, roles, texts, longest=7):
    """Made-up conversations with shared beginnings, repeats and empty ones."""
    draw = random.Random(seed)
    return {conv: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(0, longest))] for conv in range(count)}


def table(spark, conversations):
    rows = [(conv, i, role, text, "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in conversations] + [(None,)], "conv_id long")
    return spark.createDataFrame(rows, SCHEMA), ids


@pytest.mark.parametrize("tree_turns", [1, 9, 100_000])
def test_trie_equals_a_list_of_all_beginnings(spark, tree_turns):
    conversations = chats(4, 90, ["user"], ["a", "bb", "ñññ"], 4) | {500 + i: [("user", "a")] * 3 for i in range(30)}
    conversations |= {900: [("user", "deep")] * 300}
    found = [tuple(r) for r in prefix_trie(*table(spark, conversations), tree_turns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == trie(conversations)


def test_trie_of_odd_rows(spark):
    rows = [(3, None, None, "x", None), (3, 1, "", None, None), (3, 1, "", "", None), (5, 7, "", "x", None), (None, 1, "user", "lost", None)]
    found = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == trie({3: [("", "x"), ("", ""), ("", "")], 5: [("", "x")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    only_ids = spark.createDataFrame([(8,), (9,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(spark.createDataFrame([], SCHEMA), only_ids).collect()} == trie({8: [], 9: []})


def reports(spark, turns, ids=None):
    return {r.conv_id: tuple(r)[1:] for r in repair_reports(repair_conversations(turns, ids)).collect()}


def test_repairs_equal_a_search_of_all_edits(spark):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    conversations = chats(8, 300, roles, ["Yes.", "No!", "Why?", "because", " \t", "Well. ", "é…"], 9)
    conversations[1000] = [("user", f"{i}?") for i in range(70)]
    found = reports(spark, *table(spark, conversations))
    assert found == {conv: repair([(i, *turn) for i, turn in enumerate(turns)]) for conv, turns in conversations.items()}


def test_repaired_turns_and_gaps(spark):
    rows = [(1, 9, "assistant", "Hello.", None), (1, None, "user", "Hi!", None), (1, 4, "user", None, None), (2, None, None, "x.", None), (None, 1, "user", "a", None)]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    turns = [(r.conv_id, r.position, r.role, r.text) for r in repaired.where("position > 0").collect()]
    assert sorted(turns) == [(1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")]
    found = reports(spark, spark.createDataFrame(rows, SCHEMA))
    assert found == {1: repair([(None, "user", "Hi!"), (4, "user", ""), (9, "assistant", "Hello.")]), 2: repair([(None, "", "x.")])}
    assert found[1][0] == 4
    assert reports(spark, spark.createDataFrame([], SCHEMA)) == {}
