"""Profiling and feature jobs match the same jobs written in DuckDB SQL."""

import pytest

from tessera.operators.profile import five_number_summary
from tessera.plans import features, profiling

from oracle import assert_matches_sql

JOBS = [
    ("dedupe_rows", features.dedupe_rows, features.DEDUPE_ROWS_SQL, False),
    ("sale_month_parts", features.sale_month_parts, features.SALE_MONTH_PARTS_SQL, False),
    ("remaining_lease_months", features.remaining_lease_months, features.REMAINING_LEASE_MONTHS_SQL, False),
    ("flat_age", features.flat_age, features.FLAT_AGE_SQL, False),
    ("storey_midpoint", features.storey_midpoint, features.STOREY_MIDPOINT_SQL, False),
    ("clean_features", features.clean_features, features.CLEAN_FEATURES_SQL, False),
    ("table_shape", profiling.table_shape, profiling.TABLE_SHAPE_SQL, False),
    ("table_preview", profiling.table_preview, profiling.TABLE_PREVIEW_SQL, True),
    ("null_counts", profiling.null_counts, profiling.NULL_COUNTS_SQL, False),
    ("missing_ranking", profiling.missing_ranking, profiling.MISSING_RANKING_SQL, True),
    ("duplicate_count", profiling.duplicate_count, profiling.DUPLICATE_COUNT_SQL, False),
    ("duplicate_examples", profiling.duplicate_examples, profiling.DUPLICATE_EXAMPLES_SQL, False),
    ("value_counts", profiling.value_counts, profiling.VALUE_COUNTS_SQL, True),
    ("numeric_columns", profiling.numeric_columns, profiling.NUMERIC_COLUMNS_SQL, False),
    ("describe_numeric", profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL, False),
    ("five_number_summary", profiling.five_number_summary, profiling.FIVE_NUMBER_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, sf001, name, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", JOBS, ids=[j[0] for j in JOBS])
def test_job_on_odd_rows(spark, data_root, name, job, sql, ordered):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), odd, sql, ordered=ordered)


def test_quartiles_are_observed_values(spark):
    rows = [(float(v), None, 7) for v in (9, 1, 5, 3, 3)] + [(None, None, 7)]
    found = five_number_summary(spark.createDataFrame(rows, "a double, b double, c int"), ["a", "b", "c"]).collect()
    assert [tuple(r) for r in found] == [("a", 1, 3, 3, 5, 9), ("b", None, None, None, None, None), ("c", 7, 7, 7, 7, 7)]


def test_quartiles_over_many_ranges(spark):
    df = spark.range(10_001).selectExpr("id * 37 % 10001 AS a")
    assert tuple(five_number_summary(df, ["a"]).first()) == ("a", 0, 2500, 5000, 7500, 10000)
