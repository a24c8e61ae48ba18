"""Small made-up sales for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.schemas import RESALE_FEED, RESALE_RAW, SALE_COLUMNS

PLAIN = {
    "month": "2020-01",
    "town": "ELMSTEAD",
    "flat_type": "3 ROOM",
    "block": "1",
    "street_name": "ELM ST",
    "storey_range": "04 TO 06",
    "floor_area_sqm": 70.0,
    "flat_model": "Improved",
    "lease_commence_date": 1990,
    "remaining_lease": "69 years",
    "resale_price": 350000.0,
}


def sale(**changes) -> tuple:
    """A sale that differs from the plain one in the named columns."""
    row = PLAIN | changes
    return tuple(row[c] for c in SALE_COLUMNS)


def sales_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RESALE_RAW)


def feed_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (record_id, batch_id, received_at) followed by a sale."""
    return spark.createDataFrame(rows, RESALE_FEED)
