"""Mixing sources to target weights, against repeated clamping and sharing."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.mixing import cyclic_weights, mix_sources

SCHEMA = "doc_id long, source string, size long, target string"


def clamped_targets(sizes, weights, most):
    """Share everything by weight, clamp what is above its limit, and share again until nothing is."""
    clamped = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in clamped}
        left = sum(sizes.values()) - sum(clamped.values())
        targets = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: most * sizes[s] for s in free if targets[s] > most * sizes[s]}
        if not over:
            return clamped | targets
        clamped |= over


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(2)
    counts = {"a": 700, "b": 20, "Z": 90, "é": 40, None: 300, "tiny": 3, "void": 2}
    rows = [(i, s, draw.randint(1, 60)) for s, n in counts.items() for i in range(n)]
    rows = [(i, s, (0 if i else None) if s == "void" else size, "x") for i, s, size in rows] + [(0, "a", 7, "x")] * 50
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_are_met(spark, rows):
    weights = cyclic_weights(rows, [5.0, 2.0, 1.0])
    named = {r.source: r.weight for r in weights.collect()}
    assert named == {"Z": 5, "a": 2, "b": 1, "tiny": 5, "void": 2, "é": 1, None: 5}
    mixed = mix_sources(rows, weights).collect()
    assert len(mixed) == rows.count()
    sizes, taken, targets, copies = defaultdict(int), defaultdict(int), {}, defaultdict(set)
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        copies[r.source].add(r.copies)
        targets[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in mixed)
    assert targets == pytest.approx(clamped_targets(sizes, named, 3))
    assert all(abs(taken[s] - targets[s]) <= 30 for s in taken)
    assert copies["tiny"] == {3} and all(max(c) <= 3 and max(c) - min(c) <= 1 for c in copies.values())


def test_reruns_agree_whatever_the_partitions(spark, rows):
    weights = cyclic_weights(rows, [5.0, 2.0, 1.0])

    def counted(df):
        return sorted(map(repr, mix_sources(df, weights).groupBy("doc_id", "source", "size", "copies").count().collect()))

    assert counted(rows) == counted(rows.repartition(7, "size"))


def test_no_rows_no_weights(spark, rows):
    weights = cyclic_weights(rows, [1.0])
    assert mix_sources(rows.limit(0), weights).collect() == []
    none = mix_sources(rows, weights.where("source = 'a'").limit(0))
    assert none.agg(F.sum("copies")).first()[0] == 0
