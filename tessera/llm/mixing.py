"""Mix sources of text to target weights, repeating scarce ones a limited number of times.

Every source gets its weight's share of the whole. A source that would have to be repeated
too often is clamped at that limit, and what it can't give is shared among the others by weight,
which may clamp further ones, until no source is above its limit. Sources are clamped in
order of their limit for each unit of weight, so running sums in that order give all these steps at once:
the water level is the highest that any of them reaches.

Targets are then met with whole repetitions of every row and, for the rest, one more
repetition of the first rows in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.joins import broadcast_if_small
from tessera.llm.sharding import number_rows
from tessera.session import materialize

#: Rows of a source are summed by ranges of their random order, so that no task sums up a whole source.
RANGES = 1 << 12


def cyclic_weights(rows: DataFrame, weights: list[float]) -> DataFrame:
    """A weight for each ``source``: those given, over and over, for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return rows.select("source").distinct().select("source", F.get(F.lit(weights), F.pmod(place, F.lit(len(weights)))).cast("double").alias("weight"))


def water_levels(sizes: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with a ``source_size`` and ``weight``: one row per source.

    The targets add up to the sizes of all sources, and none exceeds ``max_epochs`` times its source's size,
    unless the sources with a weight are too small together for that; then all of them reach that limit.
    """
    limit = F.col("source_size") * max_epochs
    by_limit = Window.orderBy(F.col("fills_at"), F.col("source").asc_nulls_first())
    everything = Window.partitionBy()
    weighted = sizes.withColumn("fills_at", F.when(F.col("weight") > 0, limit / F.col("weight")))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    clamped = F.coalesce(F.sum(F.when(F.col("weight") > 0, limit)).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(F.col("weight") > 0, (F.sum("source_size").over(everything) - clamped) / open_weight)
    levels = weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.when(F.col("weight") > 0, F.least(limit, F.col("level") * F.col("weight"))).otherwise(0.0)
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(rows: DataFrame, weights: DataFrame, max_epochs: float = 3, seed: int = 11) -> DataFrame:
    """Add to each row how often the mix takes it (``copies``), and its source's ``source_size`` and ``target``.

    ``rows`` has a ``source`` and a ``size`` (a whole number; null counts as 0) and columns that
    identify a document; ``weights`` has one ``weight`` per ``source``. Null is a source like any other.
    A source without a weight is never taken. No row is taken more than ``max_epochs`` times (rounded up).
    A source's taken sizes differ from its target by at most half the size of one row.

    The result depends only on the rows, the weights and the seed. Equal rows are told apart by their
    number and may be taken differently often. An empty table stays empty; columns named like the
    results are replaced.
    """
    rows = rows.drop("copies", "source_size", "target").withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    order = F.xxhash64(F.lit(seed), F.col("_number"))
    placed = number_rows(rows, "_number").withColumn("_order", order).withColumn("_range", F.shiftrightunsigned("_order", 64 - RANGES.bit_length() + 1))
    placed = materialize(placed, "mix-rows")

    ranges = placed.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    ranges = materialize(ranges, "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("_sum").alias("source_size"))
    known = sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    targets = water_levels(known.fillna(0.0, "weight"), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("_whole", epochs.cast("long")).withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))

    # The range in which each source's last repetition ends, and what it takes from there.
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    reached = ranges.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    asked = _null_safe(reached, plan, "inner").where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_sum")))
    last = asked.select("source", F.col("_range").alias("_last"), (F.col("_rest") - F.col("_before")).alias("_left"))
    plan = broadcast_if_small(_null_safe(plan, last, "left"))

    joined = _null_safe(placed, plan, "left")
    inside = joined.where(F.col("_range") == F.col("_last"))
    before = Window.partitionBy("source").orderBy("_order", "_number").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("size") / 2
    inside = inside.withColumn("_more", (middle <= F.col("_left")).cast("long"))
    outside = joined.where(~F.col("_range").eqNullSafe(F.col("_last"))).withColumn("_more", F.coalesce((F.col("_range") < F.col("_last")).cast("long"), F.lit(0)))
    taken: Column = (F.col("_whole") + F.col("_more")).alias("copies")
    return inside.unionByName(outside).select(*rows.columns, "source_size", "target", taken)


def _null_safe(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``source``, null equal to null."""
    renamed = right.withColumnRenamed("source", "_source")
    return left.join(renamed, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")
