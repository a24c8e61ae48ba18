"""Uploaded CSV files taken into the sales history, which holds every sale once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.joins import null_safe_join
from tessera.plans.standardise import UNIFIED_SQL, standardise_sales, unify_spelling
from tessera.plans.uploads import INGESTED, RESALE_CSV_INGEST_SQL
from tessera.session import fresh_dir, materialize
from tessera.sources.csv_upload import ingest, parse_lines
from tessera.sources.schemas import SALE_COLUMNS, SALE_FIELDS
from tessera.sources.tables import read_table

HISTORY = T.StructType([*SALE_FIELDS, T.StructField("first_file", T.StringType())])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The sales at ``path`` with the file each came from; NULL for sales that no upload brought."""
    return spark.read.schema(HISTORY).parquet(path)


def merge_uploads(spark: SparkSession, lines: DataFrame, history_path: str, out_dir: str) -> DataFrame:
    """Append the uploaded sales that the standardised history lacks, and return those sales.

    Lines that can't be read go to ``out_dir``/quarantine with their reason. The
    others are standardised, and a sale found in several files is credited to
    the first by name. The history is scanned but never rewritten, and is not
    shuffled while the uploads are small enough to broadcast. Merging the same
    files again appends nothing, so a merge that stopped half way is completed
    by running it again.
    """
    typed = spark.read.schema(INGESTED).parquet(ingest(parse_lines(lines), out_dir)["sales"])
    uploaded = unify_spelling(typed, "file_name").groupBy(*SALE_COLUMNS).agg(F.min("file_name").alias("first_file"))
    uploaded = materialize(uploaded, "uploaded-sales")
    known = null_safe_join(read_history(spark, history_path).select(*SALE_COLUMNS), uploaded.select(*SALE_COLUMNS), SALE_COLUMNS)
    fresh = materialize(null_safe_join(uploaded, known, SALE_COLUMNS, "left_anti"), "fresh-sales")
    fresh.write.mode("append").parquet(history_path)
    return fresh


def resale_upload_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history in one spelling, merge the uploaded files into it and return it."""
    work = fresh_dir(spark, "upload-merge")
    standardise_sales(read_table(spark, tables_dir, "resale_raw")).write.parquet(f"{work}/history")
    merge_uploads(spark, read_table(spark, tables_dir, "resale_csv_lines"), f"{work}/history", f"{work}/uploads")
    return read_history(spark, f"{work}/history")


# The same in DuckDB SQL, for testing: all sales at once instead of appending the new ones.
RESALE_UPLOAD_MERGE_SQL = f"""
WITH typed AS ({RESALE_CSV_INGEST_SQL}),
sales AS (
  SELECT {UNIFIED_SQL}, NULL AS file_name, TRUE AS known FROM resale_raw
  UNION ALL
  SELECT {UNIFIED_SQL}, file_name, FALSE FROM typed
)
SELECT {', '.join(SALE_COLUMNS)}, CASE WHEN NOT bool_or(known) THEN min(file_name) END AS first_file
FROM sales GROUP BY {', '.join(SALE_COLUMNS)}
"""
