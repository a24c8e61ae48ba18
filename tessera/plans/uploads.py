"""Ingestion jobs for uploaded resale CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import fresh_dir
from tessera.sources import csv_upload as U
from tessera.sources.schemas import SALE_FIELDS
from tessera.sources.tables import read_table
from pyspark.sql import types as T

INGESTED = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *SALE_FIELDS]
)


def resale_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the uploaded lines into typed sales, quarantining bad lines; return the typed table."""
    out_dir = fresh_dir(spark, "csv-ingest")
    paths = U.ingest(U.parse_lines(read_table(spark, tables_dir, "resale_csv_lines")), out_dir)
    return spark.read.schema(INGESTED).parquet(paths["sales"])


def csv_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines skipped or quarantined by the CSV ingestion, counted by reason."""
    return U.reject_summary(U.parse_lines(read_table(spark, tables_dir, "resale_csv_lines")))


# ---------------------------------------------------------------------------
# The same parse stated in plain DuckDB SQL, for testing against another engine.

_PARSED_SQL = r"""
cleaned AS (
  SELECT file_name, line_no, line,
         CASE WHEN ends_with(nb, chr(13)) THEN substr(nb, 1, length(nb) - 1) ELSE nb END AS text
  FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS nb
        FROM resale_csv_lines)
),
split AS (
  SELECT *, list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                            THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, '')) AS fields
  FROM cleaned
),
parsed AS (
  SELECT *, CASE
      WHEN text = '' THEN 'blank'
      WHEN text = 'month,town,flat_type,block,street_name,storey_range,floor_area_sqm,flat_model,lease_commence_date,remaining_lease,resale_price' THEN 'header'
      WHEN len(fields) <> 11 THEN 'field_count'
      WHEN array_to_string(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1), ',') <> text THEN 'field_count'
      WHEN (fields[7] IS NOT NULL AND NOT regexp_full_match(fields[7], '[+-]?[0-9]+(\.[0-9]+)?'))
        OR (fields[11] IS NOT NULL AND NOT regexp_full_match(fields[11], '[+-]?[0-9]+(\.[0-9]+)?'))
        OR (fields[9] IS NOT NULL AND (NOT regexp_full_match(fields[9], '[+-]?[0-9]+') OR TRY_CAST(fields[9] AS INTEGER) IS NULL))
        THEN 'bad_number'
    END AS reason
  FROM split
)
"""

RESALE_CSV_INGEST_SQL = (
    "WITH "
    + _PARSED_SQL
    + """
SELECT file_name, line_no, fields[1] AS month, fields[2] AS town, fields[3] AS flat_type, fields[4] AS block,
       fields[5] AS street_name, fields[6] AS storey_range, CAST(fields[7] AS DOUBLE) AS floor_area_sqm,
       fields[8] AS flat_model, CAST(fields[9] AS INTEGER) AS lease_commence_date, fields[10] AS remaining_lease,
       CAST(fields[11] AS DOUBLE) AS resale_price
FROM parsed WHERE reason IS NULL
"""
)

CSV_REJECT_SUMMARY_SQL = (
    "WITH "
    + _PARSED_SQL
    + """
SELECT reason, CAST(COUNT(*) AS BIGINT) AS lines FROM parsed WHERE reason IS NOT NULL GROUP BY reason ORDER BY reason
"""
)
