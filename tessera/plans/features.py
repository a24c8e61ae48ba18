"""Feature derivation from the raw sales: parsing jobs and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.functions.sql_fragments import (
    sql_lease_months_part,
    sql_lease_years,
    sql_month_number,
    sql_month_year,
    sql_remaining_lease_months,
    sql_storey_avg,
)
from tessera.operators import profile as prof
from tessera.operators.dedupe import distinct_rows, distinct_stored_rows
from tessera.operators.star import number_sales
from tessera.sources.schemas import CLEAN_COLUMNS
from tessera.sources.tables import read_table


def derive_features(sales: DataFrame) -> DataFrame:
    """The model features of each sale, row by row."""
    year = P.month_year("month")
    return sales.select(
        "town",
        "flat_type",
        "flat_model",
        "floor_area_sqm",
        "lease_commence_date",
        year.alias("transaction_year"),
        P.month_number("month").alias("transaction_month"),
        P.remaining_lease_months("remaining_lease").alias("remaining_lease_months"),
        P.flat_age(year, F.col("lease_commence_date")).alias("flat_age"),
        P.storey_avg("storey_range").alias("storey_avg"),
        "resale_price",
    )


def clean_table(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with the model features derived, in one projection.

    Copies are removed before the text columns are dropped, so two sales that
    differ only in dropped columns stay as two (possibly equal) clean rows.
    """
    return derive_features(distinct_stored_rows(raw))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "resale_raw")


def dedupe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales with exact repeated rows removed."""
    return distinct_rows(_raw(spark, tables_dir))


def transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw sales numbered densely from 1 (reproducible across runs)."""
    return number_sales(distinct_stored_rows(_raw(spark, tables_dir)))


def sale_month_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month number of each distinct month text."""
    months = _raw(spark, tables_dir).select("month").distinct()
    return months.select(
        "month",
        P.month_year("month").alias("transaction_year"),
        P.month_number("month").alias("transaction_month"),
    )


def remaining_lease_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years, months and total months of each distinct remaining-lease text."""
    texts = _raw(spark, tables_dir).select("remaining_lease").distinct()
    return texts.select(
        "remaining_lease",
        P.lease_years("remaining_lease").alias("lease_years"),
        P.lease_months_part("remaining_lease").alias("lease_months_part"),
        P.remaining_lease_months("remaining_lease").alias("remaining_lease_months"),
    )


def flat_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat age at sale for each distinct (month, lease start year) pair."""
    pairs = _raw(spark, tables_dir).select("month", "lease_commence_date").distinct()
    year = P.month_year("month")
    return pairs.select(
        "month",
        "lease_commence_date",
        year.alias("transaction_year"),
        P.flat_age(year, F.col("lease_commence_date")).alias("flat_age"),
    )


def storey_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Midpoint of each distinct storey band."""
    bands = _raw(spark, tables_dir).select("storey_range").distinct()
    return bands.select("storey_range", P.storey_avg("storey_range").alias("storey_avg"))


def clean_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model feature table: distinct sales with derived features."""
    return clean_table(_raw(spark, tables_dir)).select(*CLEAN_COLUMNS)


# Derived features whose range is checked after cleaning.
DERIVED_FEATURES = ["remaining_lease_months", "flat_age", "storey_avg"]


def clean_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate range check (min, quartiles, max) of the derived features."""
    return prof.approx_five_number_summary(clean_table(_raw(spark, tables_dir)), DERIVED_FEATURES)


# ---------------------------------------------------------------------------
# The same jobs stated in plain DuckDB SQL, for testing against another engine.

DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM resale_raw"

SALE_MONTH_PARTS_SQL = f"""
SELECT month, {sql_month_year('month')} AS transaction_year, {sql_month_number('month')} AS transaction_month
FROM (SELECT DISTINCT month FROM resale_raw)
"""

REMAINING_LEASE_MONTHS_SQL = f"""
SELECT remaining_lease, {sql_lease_years('remaining_lease')} AS lease_years,
       {sql_lease_months_part('remaining_lease')} AS lease_months_part,
       {sql_remaining_lease_months('remaining_lease')} AS remaining_lease_months
FROM (SELECT DISTINCT remaining_lease FROM resale_raw)
"""

FLAT_AGE_SQL = f"""
SELECT month, lease_commence_date, {sql_month_year('month')} AS transaction_year,
       {sql_month_year('month')} - lease_commence_date AS flat_age
FROM (SELECT DISTINCT month, lease_commence_date FROM resale_raw)
"""

STOREY_MIDPOINT_SQL = f"""
SELECT storey_range, {sql_storey_avg('storey_range')} AS storey_avg
FROM (SELECT DISTINCT storey_range FROM resale_raw)
"""

CLEAN_FEATURES_SQL = f"""
SELECT town, flat_type, flat_model, floor_area_sqm, lease_commence_date,
       {sql_month_year('month')} AS transaction_year, {sql_month_number('month')} AS transaction_month,
       {sql_remaining_lease_months('remaining_lease')} AS remaining_lease_months,
       {sql_month_year('month')} - lease_commence_date AS flat_age,
       {sql_storey_avg('storey_range')} AS storey_avg, resale_price
FROM (SELECT DISTINCT * FROM resale_raw)
"""
