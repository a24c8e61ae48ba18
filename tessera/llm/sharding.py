"""Assign documents to shards by a keyed permutation of their row numbers.

Rows are numbered 0 to n - 1 from their content. A Feistel network over a grid
just large enough for n permutes the numbers; a result outside 0 to n - 1 is
permuted again until it falls inside (cycle walking), which keeps the mapping
one-to-one. The permuted number gives shard and slot by division, so shard
sizes differ by at most one row, the order within a shard is a reproducible
shuffle, and any row's place can be computed from its number alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

#: Buckets in which rows are numbered in parallel; their offsets make a table of this many rows at most.
BUCKETS = 1 << 14

#: Equal rows handed to one task at once when they are spread out again.
COPIES_A_BLOCK = 100_000


def permute(number: Column, rows: int, seed: int, rounds: int = 4) -> Column:
    """The place of ``number`` in a seeded permutation of 0 to ``rows`` - 1.

    Each round adds a hash of one coordinate to the other, which can be undone
    and so never maps two numbers to one. The grid has fewer than ``width``
    cells to spare, so few numbers walk, and a walk takes under ``width`` steps.
    """
    width = math.isqrt(max(rows - 1, 0)) + 1
    height = max(1, -(-rows // width))

    def once(value: Column) -> Column:
        def turn(cell: Column, key: Column) -> Column:
            x = F.pmod(cell.x + F.pmod(F.xxhash64(cell.y, key), F.lit(width)), F.lit(width))
            return F.struct(x.alias("x"), F.pmod(cell.y + F.pmod(F.xxhash64(x, -key), F.lit(height)), F.lit(height)).alias("y"))

        start = F.struct(F.pmod(value, F.lit(width)).cast("long").alias("x"), F.floor(value / width).cast("long").alias("y"))
        keys = F.array(*(F.lit(seed * 1_000 + k + 1).cast("long") for k in range(rounds)))
        return F.aggregate(keys, start, turn, lambda cell: cell.y * F.lit(width) + cell.x)

    first = once(number)
    steps = F.sequence(F.lit(1), F.lit(max(1, width)))
    walked = F.aggregate(steps, first, lambda at, _: F.when(at < rows, at).otherwise(once(at)))
    return F.when(first < rows, first).otherwise(walked)


def number_rows(rows: DataFrame, name: str, buckets: int = BUCKETS) -> DataFrame:
    """Add a gapless number from 0 that depends only on the rows' content.

    Equal rows are counted before the shuffle and spread out again at the end,
    so a row repeated any number of times never gathers in one task.
    """
    columns = [F.col(c) for c in rows.columns]
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    counted = materialize(counted.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets))), "row-counts")
    sizes = counted.groupBy("_bucket").agg(F.sum("_copies").alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(F.xxhash64(*columns), *columns).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("_before", F.coalesce(F.sum("_copies").over(inside), F.lit(0))).join(F.broadcast(offsets), "_bucket")
    first = F.col("_offset") + F.col("_before")
    blocks = placed.select(*columns, (first + F.col("_copies")).alias("_end"), F.explode(F.sequence(first, first + F.col("_copies") - 1, F.lit(COPIES_A_BLOCK).cast("long"))).alias("_start"))
    return blocks.select(*columns, F.explode(F.sequence("_start", F.least(F.col("_start") + COPIES_A_BLOCK, F.col("_end")) - 1)).alias(name))


def assign_shards(rows: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Add ``row_number``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0) to every row.

    Shard sizes differ by at most one row. The result depends only on the rows,
    the shard count and the seed, not on how the rows are partitioned. Pass the
    columns that identify a document and join the rest later: all columns given
    take part in the numbering. Nulls are ordinary values, equal rows get
    different slots, and an empty table stays empty. Columns named like the
    results are replaced.
    """
    rows = rows.drop("row_number", "shard", "slot")
    numbered = number_rows(rows, "row_number")
    total = rows.count()
    place = numbered.withColumn("_place", permute(F.col("row_number"), total, seed))
    return place.select(*rows.columns, "row_number", F.pmod("_place", F.lit(shards)).cast("int").alias("shard"), F.floor(F.col("_place") / shards).cast("long").alias("slot"))
