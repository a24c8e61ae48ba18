"""Ranking building blocks shared by the market reports.

Per-group top-n uses ``row_number() <= n`` so that Spark plans a
``WindowGroupLimit``: each map task keeps only n rows per group before the
shuffle, so a hot group (one town with a third of all sales) never ships its
rows to a single task. Unpartitioned windows appear only over small
aggregated tables (one row per month, year or town), never over sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int) -> DataFrame:
    """The first n rows of each group under ``order`` (a total order breaks ties)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def group_mode(
    df: DataFrame, group_cols: list[str], value_col: str, count_name: str
) -> DataFrame:
    """Most frequent ``value_col`` per group with its count.

    Ties go to the smallest value, NULL first. Counting is a partial
    aggregation; the mode is picked over the small (group, value) table.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).cast("long").alias(count_name))
    return top_n_per_group(
        counts, group_cols, [F.col(count_name).desc(), F.col(value_col).asc_nulls_first()], 1
    )


def with_previous(df: DataFrame, order_cols: list[str], value_col: str, prev_name: str) -> DataFrame:
    """Add the value of the nearest earlier row (periods present, gaps not filled)."""
    return df.withColumn(prev_name, F.lag(value_col).over(Window.orderBy(*order_cols)))


def pct_change(current: Column, previous: Column) -> Column:
    """Percent change rounded to 2 places; NULL when either side is NULL or previous is 0."""
    return F.round(F.when(previous != 0, (current - previous) / previous * 100), 2)


def previous_row(df: DataFrame, key: str, order: str, value_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``_prev_<c>`` for ``order`` and each value column: the previous row of the same key.

    ``order`` must be non-NULL and unique within a key. A plain window
    partitioned by the key would hold all rows of a hot key in one task.
    Instead the rows are range-partitioned on (key, order), so one key's rows
    may span several tasks; each task takes the previous row locally, and the
    first row of a key in a task takes the last row of that key from the
    nearest earlier task, through a table with one row per (task, key).
    The range-partitioned rows are written once below the shared root so
    both branches see the same partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, key, order).withColumn("_part", F.spark_partition_id()), "ranged")
    tracked = [order, *value_cols]
    local = Window.partitionBy("_part", key).orderBy(order)
    with_local = ranged.select("*", *[F.lag(c).over(local).alias(f"_prev_{c}") for c in tracked])
    last = ranged.groupBy("_part", key).agg(F.max(F.struct(*tracked)).alias("_last"))
    # One row per (task, key): a key spans at most n tasks, so this window is bounded.
    carried = last.select(
        "_part", key, F.lag("_last").over(Window.partitionBy(key).orderBy("_part")).alias("_carry")
    )
    out = with_local.join(carried, ["_part", key], "left").withColumn(
        "_first_here", F.col(f"_prev_{order}").isNull()
    )
    for c in tracked:
        out = out.withColumn(
            f"_prev_{c}", F.when(F.col("_first_here"), F.col(f"_carry.{c}")).otherwise(F.col(f"_prev_{c}"))
        )
    return out.drop("_part", "_carry", "_first_here")
