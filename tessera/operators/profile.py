"""Single-scan profilers for any table.

Each profiler computes all of its columns in one aggregation (one pass over
the data, partial aggregates combined map-side) and returns a small typed
table rather than printing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import materialize

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def numeric_columns(df: DataFrame) -> DataFrame:
    """Project onto the columns whose type is numeric, in table order."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)])


def null_counts(df: DataFrame) -> DataFrame:
    """One wide row: the number of NULLs in each column (NaN is not NULL)."""
    return df.agg(
        *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns]
    )


def missing_ranking(df: DataFrame) -> DataFrame:
    """(column_name, missing) per column, NULL or NaN counted, most first."""
    counts = df.agg(
        *[
            F.count_if(
                F.col(f.name).isNull() | F.isnan(f.name) if _is_float(f.dataType) else F.col(f.name).isNull()
            )
            .cast("long")
            .alias(f.name)
            for f in df.schema.fields
        ]
    )
    long = counts.unpivot([], counts.columns, "column_name", "missing")
    return long.orderBy(F.col("missing").desc(), F.col("column_name").asc())


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, count) for every value of every listed column.

    The columns are unpivoted into one long (column, value) stream and counted
    by a single aggregation, so the table is read once rather than once per
    column. Values are rendered as text; NULL stays NULL.
    """
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("count"))


def describe_numeric(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max per numeric column, as doubles."""
    cols = numeric_columns(df).columns
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__count").cast("long").alias("count"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__stddev").alias("stddev"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                )
                for c in cols
            ]
        )
    ).alias("_r")
    return wide.select(rows).select("_r.*")


def _long_stats(wide: DataFrame, cols: list[str], stats: list[str]) -> DataFrame:
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    *[F.col(f"{c}__{s}").cast("double").alias(s) for s in stats],
                )
                for c in cols
            ]
        )
    ).alias("_r")
    return wide.select(rows).select("_r.*")


def five_number_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact min, quartiles and max per column; all NULL if a column has no value.

    The p-quantile is the smallest value v with at least p*n values <= v, so
    every reported quartile is an observed value. Rows are first counted per
    value. The counts are range-partitioned by value, so that each task ranks
    its own range, starting from the total of the ranges before it. No task
    holds all distinct values of a column.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("col"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)])
    counts = df.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("col", "value").agg(F.count(F.lit(1)).alias("n"))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that ranges and their totals come from the same partitioning.
    ranged = materialize(counts.repartitionByRange(partitions, "col", "value").withColumn("part", F.spark_partition_id()), "value-counts")
    # One row per column and range, so these windows are small.
    totals = ranged.groupBy("col", "part").agg(F.sum("n").alias("in_part"))
    column = Window.partitionBy("col")
    starts = totals.select(
        "col",
        "part",
        (F.sum("in_part").over(column.orderBy("part")) - F.col("in_part")).alias("before"),
        F.sum("in_part").over(column).alias("total"),
    )
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("col", "part").orderBy("value"))
    ranked = ranged.join(F.broadcast(starts), ["col", "part"]).withColumn("up_to", up_to)
    quartiles = [
        F.min(F.when(F.col("up_to") >= p * F.col("total"), F.col("value"))).alias(name)
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))
    ]
    found = ranked.groupBy("col").agg(F.min("value").alias("min"), *quartiles, F.max("value").alias("max"))
    names = df.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, columns))).alias("col", "column_name"))
    return names.join(found, "col", "left").orderBy("col").drop("col")


def approx_five_number_summary(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact min and max with approximate quartiles from a mergeable sketch.

    ``percentile_approx`` keeps a bounded-size summary per partition and merges
    them, so memory does not grow with the data; each quartile is an observed
    value whose rank is within n/accuracy of the exact one.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        aggs += [
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            q.getItem(0).alias(f"{c}__p25"),
            q.getItem(1).alias(f"{c}__p50"),
            q.getItem(2).alias(f"{c}__p75"),
        ]
    return _long_stats(df.agg(*aggs), columns, ["min", "p25", "p50", "p75", "max"])


def table_shape(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, column_count, column_schema) per table.

    Row counts are one aggregate per table, unioned into a single job.
    """
    parts = []
    for name, df in tables.items():
        schema = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
        parts.append(
            df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.lit(schema).alias("column_schema"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows in a total, reproducible order (all columns, nulls first)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
