"""Star-schema jobs: dimensions, the written star, round trip, report suite, feed merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dedupe import distinct_rows, distinct_stored_rows
from tessera.operators.star import (
    DIMENSIONS,
    FACT_COLUMNS,
    build_dimension,
    build_fact,
    months_apart,
    round_trip_check,
)
from tessera.plans import reports as R
from tessera.session import fresh_dir, materialize
from tessera.sources.schemas import FEED_RECORDS, FREE_IDS, RESALE_FEED, SALE_COLUMNS, STAR_SCHEMAS
from tessera.sources.tables import CSV_EXACT_READ, CSV_EXACT_WRITE, read_table

STAR_TABLES = ["resale", "location", "flat", "lease", "time"]

# The fact is stored in one folder per time member (sale month), so a merge of
# recent deliveries reads and rewrites only the months it touches.
FACT_PARTITION = "time_id"
# Numbers shrink to less than half, and the texts of members to a quarter.
STAR_WRITE = CSV_EXACT_WRITE | {"compression": "gzip"}


def write_star_table(df: DataFrame, path: str, mode: str = "overwrite", by_month: bool = False) -> None:
    """Write one star table as compressed headed CSV; the fact is partitioned by sale month.

    ``by_month`` says that each task already has few of the fact's months.
    """
    if "transaction_id" in df.columns:
        # Range-partitioning on (month, id) gives each task a contiguous slice,
        # so a task writes to few month folders and a big month is split across
        # tasks instead of landing in one.
        rows = df if by_month else df.repartitionByRange(FACT_PARTITION, "transaction_id")
        rows.write.mode(mode).options(**STAR_WRITE).partitionBy(FACT_PARTITION).csv(path)
    else:
        df.write.mode(mode).options(**STAR_WRITE).csv(path)


def overwrite_fact_months(df: DataFrame, path: str) -> None:
    """Replace only the month folders of the fact that ``df`` has rows for."""
    (
        df.select(*FACT_COLUMNS)
        .repartitionByRange(FACT_PARTITION, "transaction_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**STAR_WRITE)
        .partitionBy(FACT_PARTITION)
        .csv(path)
    )


def read_star_table(spark: SparkSession, star_dir: str, name: str) -> DataFrame:
    options = CSV_EXACT_READ | {"multiLine": name in DIMENSIONS}  # the fact holds numbers only
    df = spark.read.options(**options).schema(STAR_SCHEMAS[name]).csv(f"{star_dir}/{name}")
    return df.select(*STAR_SCHEMAS[name].fieldNames())


def read_star(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """The five written star tables, read with their declared schemas."""
    return {name: read_star_table(spark, star_dir, name) for name in STAR_TABLES}


def _raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, tables_dir, "resale_raw"))


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (town, street_name, block) of the sales with a dense key."""
    return build_dimension(_raw_sales(spark, tables_dir), "location")


def dim_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (flat_type, flat_model, storey_range, floor_area_sqm) with a dense key."""
    return build_dimension(_raw_sales(spark, tables_dir), "flat")


def dim_lease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (lease_commence_date, remaining_lease) with a dense key."""
    return build_dimension(_raw_sales(spark, tables_dir), "lease")


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sale months with year, month number, quarter and a dense key."""
    return build_dimension(_raw_sales(spark, tables_dir), "time")


def write_star(spark: SparkSession, raw: DataFrame, star_dir: str) -> dict[str, int]:
    """Normalise raw sales into the star and write the five tables as headed CSV.

    The distinct sales are written once and read by the five writes. The
    fact is built against the staged dimensions, which hold exactly the rows
    written, so the stored ids are the ones the fact references. Earlier
    output in ``star_dir`` is replaced. Returns the row count of each table.
    """
    sales = materialize(distinct_stored_rows(raw.select(*SALE_COLUMNS)), "star-sales")
    # Each dimension is staged as Parquet once, then written as CSV from the
    # staged copy, since the fact joins it too. The fact's numbering already
    # gives each task a range of months, so its rows are shuffled once.
    dims = {}
    for name in DIMENSIONS:
        dims[name] = materialize(build_dimension(sales, name), f"star-{name}")
        write_star_table(dims[name], f"{star_dir}/{name}")
    sizes = {name: df.count() for name, df in dims.items()}
    write_star_table(build_fact(sales, dims, sizes=sizes), f"{star_dir}/resale", by_month=months_apart(sizes))
    counts = {"resale": sales.count(), **sizes}
    reset_merge_state(spark, star_dir, counts["resale"])
    return counts


def reset_merge_state(spark: SparkSession, star_dir: str, top: int) -> None:
    """Start feed-merge state afresh for a newly built star whose ids run 1..top."""
    spark.createDataFrame([], FEED_RECORDS).write.mode("overwrite").parquet(f"{star_dir}/records")
    spark.createDataFrame([], FREE_IDS).write.mode("overwrite").parquet(f"{star_dir}/free_ids")
    one = spark.range(1)
    one.select(F.lit(int(top)).cast("long").alias("history_top")).write.mode("overwrite").parquet(
        f"{star_dir}/history_top"
    )
    one.select(F.lit(int(top)).cast("long").alias("fact_top")).write.mode("overwrite").parquet(f"{star_dir}/fact_top")


def resale_star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the star from the raw history; return the written fact."""
    star_dir = fresh_dir(spark, "star")
    write_star(spark, read_table(spark, tables_dir, "resale_raw"), star_dir)
    return read_star(spark, star_dir)["resale"]


def star_round_trip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that the written star joined back gives exactly the distinct raw sales."""
    star_dir = fresh_dir(spark, "star")
    raw = read_table(spark, tables_dir, "resale_raw")
    write_star(spark, raw, star_dir)
    return round_trip_check(distinct_stored_rows(raw), read_star(spark, star_dir))


PREVIEW_ROWS = 50


def preview_star(star: dict[str, DataFrame], fact_rows: int = PREVIEW_ROWS) -> DataFrame:
    """All dimension rows and the first sales of the fact in one table.

    ``table_name`` tells each row's table; columns that a table lacks are NULL.
    """
    shown = star | {"resale": star["resale"].orderBy("transaction_id").limit(fact_rows)}
    fields = {f.name: f.dataType for name in STAR_TABLES for f in STAR_SCHEMAS[name].fields}
    first = FACT_COLUMNS + ["month", "year", "month_num", "quarter"]
    columns = first + [c for c in fields if c not in first]
    parts = [
        df.select(
            F.lit(name).alias("table_name"),
            *[F.col(c) if c in df.columns else F.lit(None).cast(fields[c]).alias(c) for c in columns],
        )
        for name, df in shown.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def star_table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the star and show its four dimensions and the fifty sales with the lowest ids."""
    star_dir = fresh_dir(spark, "star")
    write_star(spark, read_table(spark, tables_dir, "resale_raw"), star_dir)
    return preview_star(read_star(spark, star_dir))


# Reports that read the flat dimension on its own rather than the sales.
_FLAT_ONLY = {"area_extent", "large_flat_count"}


def run_report_suite(spark: SparkSession, star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All market reports over the star, registered as temporary views.

    The five tables become views; the sales view joins the fact to its
    dimensions by id and is written once, since every report reads it.
    """
    for name, df in star.items():
        df.createOrReplaceTempView(name)
    joined = spark.sql(
        """
        SELECT r.transaction_id, t.month, l.town, f.flat_type, l.block, l.street_name,
               f.storey_range, f.floor_area_sqm, f.flat_model, s.lease_commence_date,
               s.remaining_lease, r.resale_price
        FROM resale r
        JOIN time t ON r.time_id = t.time_id
        JOIN location l ON r.location_id = l.location_id
        JOIN flat f ON r.flat_id = f.flat_id
        JOIN lease s ON r.lease_id = s.lease_id
        """
    )
    sales = materialize(joined, "report-sales")
    sales.createOrReplaceTempView("sales")
    plain = sales.drop("transaction_id")
    out = {}
    for name, report in R.REPORTS.items():
        if name in _FLAT_ONLY:
            flats = spark.table("flat").drop("flat_id")
            out[name] = report(flats)
        else:
            out[name] = report(plain)
    out["price_outliers"] = R.price_outliers(sales)
    return out


def market_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the star, load it as views and run all twenty-one reports.

    Returns every row of every report: the report's name and the row as JSON.
    """
    star_dir = fresh_dir(spark, "star")
    write_star(spark, read_table(spark, tables_dir, "resale_raw"), star_dir)
    results = run_report_suite(spark, read_star(spark, star_dir))
    as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("report"), as_json.alias("result")) for name, df in results.items()])


# ---------------------------------------------------------------------------
# Merging feed sales into an existing star


def current_feed_versions(feed: DataFrame) -> DataFrame:
    """The current version of each feed record: its row with the latest received_at.

    Rows equal in (record_id, received_at) are copies, so the struct maximum
    picks one well-defined row. A partial aggregate per map task keeps the
    shuffle to one row per record and task, however many replays a record has.
    """
    others = [c for c in RESALE_FEED.fieldNames() if c not in ("record_id", "received_at")]
    latest = feed.groupBy("record_id").agg(F.max(F.struct("received_at", *others)).alias("_v"))
    return latest.select("record_id", "_v.received_at", *[f"_v.{c}" for c in others]).select(
        *RESALE_FEED.fieldNames()
    )


# What a correct star build reports when joined back: every distinct sale
# matched once, nothing missing or extra. Stated in DuckDB SQL for testing.
STAR_ROUND_TRIP_CHECK_SQL = """
SELECT d AS distinct_sales, d AS fact_rows, d AS matched, CAST(0 AS BIGINT) AS missing,
       CAST(0 AS BIGINT) AS extra, TRUE AS ok
FROM (SELECT CAST(COUNT(*) AS BIGINT) AS d FROM (SELECT DISTINCT * FROM resale_raw))
"""
