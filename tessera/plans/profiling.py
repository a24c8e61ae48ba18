"""Data-quality profiles of the raw sales and the hotel bookings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import profile as prof
from tessera.operators.dedupe import distinct_rows, duplicate_count as _duplicate_count
from tessera.operators.dedupe import duplicate_examples as _duplicate_examples
from tessera.sources.schemas import TABLES
from tessera.sources.tables import read_table, table_path

# The hotel columns whose value frequencies are profiled.
BOOKING_FREQUENCY_COLUMNS = [
    "hotel",
    "arrival_date_month",
    "children",
    "babies",
    "market_segment",
    "distribution_channel",
    "reserved_room_type",
    "assigned_room_type",
    "deposit_type",
    "reservation_status",
    "customer_type",
]

# Raw sale columns whose spread is checked for outliers before cleaning.
OUTLIER_CHECK_COLUMNS = ["resale_price", "floor_area_sqm", "lease_commence_date"]


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and schema of each input table, as it is stored."""
    return prof.table_shape(spark, {name: spark.read.parquet(table_path(tables_dir, name)) for name in TABLES})


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten raw sale rows in a fixed, reproducible order."""
    return prof.table_preview(read_table(spark, tables_dir, "resale_raw"), 10)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per raw sale column, in one wide row."""
    return prof.null_counts(read_table(spark, tables_dir, "resale_raw"))


def missing_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sale columns ranked by missing (NULL or NaN) values."""
    return prof.missing_ranking(read_table(spark, tables_dir, "resale_raw"))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, distinct and surplus rows of the raw sales."""
    return _duplicate_count(read_table(spark, tables_dir, "resale_raw"))


def duplicate_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two copies of every hotel booking row that occurs more than once."""
    return _duplicate_examples(read_table(spark, tables_dir, "hotel_bookings"), 2)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value frequencies of eleven booking columns after removing repeated rows."""
    bookings = distinct_rows(read_table(spark, tables_dir, "hotel_bookings"))
    return prof.value_counts(bookings, BOOKING_FREQUENCY_COLUMNS).orderBy(
        "column_name", F.col("count").desc(), F.col("value").asc_nulls_first()
    )


def numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking table projected onto its numeric columns."""
    return prof.numeric_columns(read_table(spark, tables_dir, "hotel_bookings"))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each numeric booking column after removing repeated rows."""
    return prof.describe_numeric(distinct_rows(read_table(spark, tables_dir, "hotel_bookings")))


def five_number_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact min, quartiles and max of price, area and lease start year (all rows)."""
    return prof.five_number_summary(read_table(spark, tables_dir, "resale_raw"), OUTLIER_CHECK_COLUMNS)


def booking_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the hotel bookings table in one long table.

    Sections: ``shape`` (rows, columns), ``nulls`` per column, ``duplicates``
    (total, distinct, surplus), ``frequency`` of eleven columns after
    removing repeated rows, and ``numeric`` statistics after removing them.
    Columns: section, column_name, item, value (text), count (where a count).
    """
    bookings = read_table(spark, tables_dir, "hotel_bookings")
    deduped = distinct_rows(bookings)

    def long(df: DataFrame, section: str, column_name, item, value, count) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            column_name.cast("string").alias("column_name"),
            item.cast("string").alias("item"),
            value.cast("string").alias("value"),
            count.cast("long").alias("count"),
        )

    null_wide = prof.null_counts(bookings)
    nulls = null_wide.unpivot([], null_wide.columns, "column_name", "nulls")
    dup = _duplicate_count(bookings)
    dup_long = dup.unpivot([], dup.columns, "item", "n")
    freq = prof.value_counts(deduped, BOOKING_FREQUENCY_COLUMNS)
    stats = prof.describe_numeric(deduped)
    stats_long = stats.select(
        "column_name",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("item"), F.col(s).cast("double").alias("v"))
                    for s in ("count", "mean", "stddev", "min", "max")
                ]
            )
        ).alias("_s"),
    )
    parts = [
        long(
            bookings.agg(F.count(F.lit(1)).alias("n")),
            "shape",
            F.lit(None),
            F.lit("rows"),
            F.lit(None),
            F.col("n"),
        ),
        long(
            spark.range(1),
            "shape",
            F.lit(None),
            F.lit("columns"),
            F.lit(None),
            F.lit(len(bookings.columns)),
        ),
        long(nulls, "nulls", F.col("column_name"), F.lit("nulls"), F.lit(None), F.col("nulls")),
        long(dup_long, "duplicates", F.lit(None), F.col("item"), F.lit(None), F.col("n")),
        long(freq, "frequency", F.col("column_name"), F.lit("value"), F.col("value"), F.col("count")),
        long(stats_long, "numeric", F.col("column_name"), F.col("_s.item"), F.col("_s.v"), F.lit(None)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# The same profiles stated in plain DuckDB SQL, for testing against another engine.

_RAW_COLUMNS = [f.name for f in TABLES["resale_raw"].fields]
_RAW_DOUBLES = ["floor_area_sqm", "resale_price"]
_HOTEL_NUMERIC = [
    "is_canceled",
    "lead_time",
    "arrival_date_year",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "children",
    "babies",
    "agent",
    "adr",
]


def _schema_text(name: str) -> str:
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in TABLES[name].fields)


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"{len(TABLES[name].fields)} AS column_count, '{_schema_text(name)}' AS column_schema FROM {name}"
    for name in TABLES
)

TABLE_PREVIEW_SQL = (
    "SELECT * FROM resale_raw ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _RAW_COLUMNS)
    + " LIMIT 10"
)

NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in _RAW_COLUMNS
) + " FROM resale_raw"

MISSING_RANKING_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c in _RAW_DOUBLES else "")
        + ") AS BIGINT) AS missing FROM resale_raw"
        for c in _RAW_COLUMNS
    )
    + ") ORDER BY missing DESC, column_name ASC"
)

DUPLICATE_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM resale_raw)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM resale_raw)) AS BIGINT) AS duplicate_rows
FROM resale_raw
"""

DUPLICATE_EXAMPLES_SQL = f"""
WITH repeated AS (
  SELECT * EXCLUDE (copies) FROM (SELECT *, COUNT(*) AS copies FROM hotel_bookings GROUP BY ALL) WHERE copies > 1
)
SELECT {', '.join(f.name for f in TABLES['hotel_bookings'].fields)}
FROM repeated CROSS JOIN range(2)
"""

VALUE_COUNTS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM hotel_bookings) SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS count "
        f"FROM d GROUP BY {c}"
        for c in BOOKING_FREQUENCY_COLUMNS
    )
    + ") ORDER BY column_name, count DESC, value ASC NULLS FIRST"
)

NUMERIC_COLUMNS_SQL = f"SELECT {', '.join(_HOTEL_NUMERIC)} FROM hotel_bookings"

DESCRIBE_NUMERIC_SQL = "WITH d AS (SELECT DISTINCT * FROM hotel_bookings) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS count, CAST(AVG({c}) AS DOUBLE) AS mean, "
    f"CAST(STDDEV_SAMP({c}) AS DOUBLE) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min, "
    f"CAST(MAX({c}) AS DOUBLE) AS max FROM d"
    for c in _HOTEL_NUMERIC
)


def _exact_quantile_sql(c: str, p: float) -> str:
    # The smallest value v with at least p * n values <= v.
    return (
        f"(SELECT MIN(v) FROM (SELECT v, COUNT(*) OVER (ORDER BY v RANGE UNBOUNDED PRECEDING) AS le, "
        f"COUNT(*) OVER () AS n FROM (SELECT CAST({c} AS DOUBLE) AS v FROM resale_raw WHERE {c} IS NOT NULL)) "
        f"WHERE le >= {p} * n)"
    )


FIVE_NUMBER_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(MIN({c}) AS DOUBLE) AS min, {_exact_quantile_sql(c, 0.25)} AS p25, "
    f"{_exact_quantile_sql(c, 0.5)} AS p50, {_exact_quantile_sql(c, 0.75)} AS p75, "
    f"CAST(MAX({c}) AS DOUBLE) AS max FROM resale_raw"
    for c in OUTLIER_CHECK_COLUMNS
)
