"""Exact-copy detection over whole rows.

Rows are copies when every column is equal, NULL counting as equal to NULL
and NaN to NaN (Spark normalises both in grouping keys). Grouping is one hash
aggregation over the full row: copies collapse in the map-side partial
aggregate before anything is shuffled, so a row repeated millions of times
costs one shuffled record per map task, not millions.

A long stored table with few copies is better served by ``distinct_stored_rows``,
which shuffles a short hash of every row, and whole rows only where their hash
may occur twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row value."""
    return df.dropDuplicates()


# The marks of repeated hashes: 2^20 words of 64 bits, some 40 MB when broadcast, however long the table is.
MARK_BITS = 26


def distinct_stored_rows(df: DataFrame, mark_bits: int = MARK_BITS) -> DataFrame:
    """One row per distinct row value of a table that gives the same rows whenever it is read.

    Hashes that occur twice are marked in a bit table of bounded size. Rows
    without a mark have no copy and stay where they are; only the others are
    grouped in full. A mark shared by chance costs a little work and no row, and
    with many copies this becomes plain grouping.
    """
    # Adding 0.0 makes -0.0 hash like 0.0, which grouping takes for equal.
    values = [F.col(c) + F.lit(0.0).cast(t) if t in ("double", "float") else F.col(c) for c, t in df.dtypes]
    hashed = F.xxhash64(*values)
    place = F.col("_hash").bitwiseAND(F.lit((1 << mark_bits) - 1))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    repeated = df.select(hashed.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    marks = repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    checked = df.withColumn("_hash", hashed).withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    marked = F.coalesce(F.getbit("_marks", bit), F.lit(0)) == 1
    return checked.where(~marked).select(*df.columns).unionAll(checked.where(marked).select(*df.columns).dropDuplicates())


def duplicate_count(df: DataFrame) -> DataFrame:
    """(total_rows, distinct_rows, duplicate_rows) in one aggregation."""
    per_value = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_value.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def stored_duplicate_count(df: DataFrame) -> DataFrame:
    """``duplicate_count`` of a table that gives the same rows whenever it is read, by short hashes."""
    rows = df.agg(F.count(F.lit(1)).alias("total_rows"))
    distinct = distinct_stored_rows(df).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return rows.crossJoin(distinct).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def duplicate_examples(df: DataFrame, copies: int = 2) -> DataFrame:
    """``copies`` copies of every row value that occurs more than once."""
    cols = df.columns
    repeated = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    return repeated.select(
        *cols, F.explode(F.array_repeat(F.lit(1), F.least(F.col("_copies"), F.lit(copies)).cast("int"))).alias("_n")
    ).drop("_n")
