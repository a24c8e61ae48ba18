"""Checking the price of a new sale against comparable earlier sales in its town."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.functions.sql_fragments import sql_month_number, sql_month_year, sql_round2
from tessera.operators.dedupe import distinct_rows
from tessera.plans.star_jobs import current_feed_versions
from tessera.sources.tables import read_table

MONTHS_BACK = 12
AREA_REACH = 5.0
# Areas are matched by bands of this width. It exceeds the greatest difference that rounds
# to the reach, so comparable areas always lie in the same band or in neighbouring ones.
BAND_WIDTH = AREA_REACH + 1

CELL = ["town", "flat_type", "month_no", "floor_area_sqm"]


def _month_no() -> F.Column:
    """Months since year 0, so that consecutive sale months differ by one."""
    return (P.month_year("month") * 12 + P.month_number("month")).alias("month_no")


def estimate_from_comparables(new_sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each new sale's number of comparables and the price they suggest.

    ``new_sales`` has one row per ``record_id`` with the sale columns. Comparables
    are distinct sales of ``history`` with the same town and flat type, 1 to 12
    months earlier, whose floor area differs by at most 5 square metres (rounded
    to one decimal) and whose area and price are above 0. The estimate is their
    mean price per square metre times the sale's own area.

    No sale is ever paired with another. The history shrinks to counts and sums
    per town, type, month and area, and the new sales to their distinct
    combinations of the same four. Only these small tables meet, by an
    equality join on town, type, month and area band, so a busy town
    spreads over tasks by month and band.
    """
    ratio = F.col("resale_price") / F.col("floor_area_sqm")
    usable = (
        (F.col("floor_area_sqm") > 0) & ~F.isnan("floor_area_sqm") & (F.col("resale_price") > 0) & ~F.isnan("resale_price")
    )
    cells = (
        distinct_rows(history)
        .where(usable)
        .select("town", "flat_type", _month_no(), "floor_area_sqm", ratio.alias("ratio"))
        .where(F.col("town").isNotNull() & F.col("flat_type").isNotNull() & F.col("month_no").isNotNull())
        .groupBy(*CELL)
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("ratio").alias("ratios"))
    )
    # Each cell serves the sales of the twelve months after it.
    served = cells.select(
        "town",
        "flat_type",
        F.explode(F.sequence(F.col("month_no") + 1, F.col("month_no") + MONTHS_BACK)).alias("month_no"),
        F.rint(F.col("floor_area_sqm") / BAND_WIDTH).alias("band"),
        F.col("floor_area_sqm").alias("area"),
        "sales",
        "ratios",
    )

    asked = new_sales.withColumn("month_no", _month_no())
    band = F.rint(F.col("floor_area_sqm") / BAND_WIDTH)
    questions = (
        asked.select(*CELL)
        .distinct()
        .withColumn("band", F.explode(F.array_distinct(F.array(band - 1, band, band + 1))))
    )
    close = F.round(F.abs(F.col("floor_area_sqm") - F.col("area")), 1) <= AREA_REACH
    answers = (
        questions.join(served, ["town", "flat_type", "month_no", "band"])
        .where(close)
        .groupBy(*CELL)
        .agg(F.sum("sales").alias("comparables"), F.sum("ratios").alias("ratios"))
    )

    estimate = F.col("ratios") / F.col("comparables") * F.col("floor_area_sqm")
    return asked.join(answers, CELL, "left").select(
        "record_id",
        "resale_price",
        F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"),
        F.round(estimate, 2).alias("estimated_price"),
        F.round(F.when(estimate != 0, (F.col("resale_price") - estimate) / estimate * 100), 2).alias("deviation_pct"),
    )


def comparable_sales_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each delivered sale with the price that earlier comparable sales suggest."""
    current = current_feed_versions(read_table(spark, tables_dir, "resale_feed"))
    return estimate_from_comparables(current, read_table(spark, tables_dir, "resale_raw"))


# The same by pairing every delivered sale with every comparable, for testing on small tables.
_MONTH_NO = f"{sql_month_year('month')} * 12 + {sql_month_number('month')}"
COMPARABLE_SALES_ESTIMATE_SQL = f"""
WITH latest AS (
  SELECT * FROM resale_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1
),
asked AS (SELECT *, {_MONTH_NO} AS month_no FROM latest),
earlier AS (
  SELECT *, {_MONTH_NO} AS month_no FROM (SELECT DISTINCT * FROM resale_raw)
  WHERE floor_area_sqm > 0 AND NOT isnan(floor_area_sqm) AND resale_price > 0 AND NOT isnan(resale_price)
),
found AS (
  SELECT a.record_id, ANY_VALUE(a.resale_price) AS resale_price, COUNT(e.resale_price) AS comparables,
         AVG(e.resale_price / e.floor_area_sqm) * ANY_VALUE(a.floor_area_sqm) AS estimate
  FROM asked a LEFT JOIN earlier e
    ON a.town = e.town AND a.flat_type = e.flat_type AND a.month_no - e.month_no BETWEEN 1 AND {MONTHS_BACK}
   AND ROUND(ABS(a.floor_area_sqm - e.floor_area_sqm), 1) <= {AREA_REACH}
  GROUP BY a.record_id
)
SELECT record_id, resale_price, CAST(comparables AS BIGINT) AS comparables,
       {sql_round2('estimate')} AS estimated_price,
       CASE WHEN estimate <> 0 THEN {sql_round2('(resale_price - estimate) / estimate * 100')} END AS deviation_pct
FROM found
"""
