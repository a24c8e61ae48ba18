"""Removing copies from stored tables."""

import math

from pyspark.sql import functions as F

from tessera.operators.dedupe import distinct_rows, distinct_stored_rows, duplicate_count, stored_duplicate_count


def test_each_stored_row_stays_once(spark):
    rows = [(0.0, "a"), (-0.0, "a"), (math.nan, None), (math.nan, None), (1.0, None), (None, "b"), (None, "b"), (None, None)]
    rows += [(float(i % 700), "many") for i in range(1000)]
    table = spark.createDataFrame(rows, "x double, y string").repartition(3)
    for bits in (6, 26):  # with 64 marks, most rows share one by chance
        got = distinct_stored_rows(table, bits)
        assert got.columns == ["x", "y"] and got.count() == 705
        assert got.exceptAll(distinct_rows(table)).isEmpty()


def test_rows_without_copies_are_not_grouped_in_full(spark):
    table = spark.range(5000).select("id", F.concat(F.lit("text "), "id").alias("text"))
    plan = distinct_stored_rows(table)._jdf.queryExecution().optimizedPlan().toString()
    unmarked = plan.split("Aggregate [id", 1)[0]
    assert "Union" in unmarked and "getbit" in unmarked


def test_copies_are_counted_alike_by_hashes(spark):
    rows = [(0.0, "a"), (-0.0, "a"), (None, None), (None, None), (1.0, None)]
    for table in (spark.createDataFrame(rows, "x double, y string"), spark.createDataFrame([], "x double, y string")):
        assert stored_duplicate_count(table).collect() == duplicate_count(table).collect()
