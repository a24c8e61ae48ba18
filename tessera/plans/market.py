"""Market reports over the raw sales history.

Each job reads ``resale_raw`` from a folder of Parquet tables, treats its
distinct rows as sales and runs one report of ``tessera.plans.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.sql_fragments import (
    SQL_SALES,
    sql_area_group,
    sql_floor_group,
    sql_lease_status,
    sql_month_number,
    sql_month_year,
    sql_price_per_sqm,
    sql_quarter,
    sql_round2,
)
from tessera.operators.dedupe import distinct_stored_rows
from tessera.operators.star import number_sales
from tessera.plans import reports as R
from tessera.session import materialize
from tessera.sources.tables import read_table


def raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sales_from_raw(read_table(spark, tables_dir, "resale_raw"))


def _job(report):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return report(raw_sales(spark, tables_dir))

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


priciest_towns = _job(R.priciest_towns)
cheapest_towns = _job(R.cheapest_towns)
top_sales = _job(R.top_sales)
top_sales_per_year = _job(R.top_sales_per_year)
modal_type_by_town = _job(R.modal_type_by_town)
modal_floor_by_town = _job(R.modal_floor_by_town)
price_by_town_type = _job(R.price_by_town_type)
priciest_street = _job(R.priciest_street)
yearly_price_growth = _job(R.yearly_price_growth)
price_range_by_area = _job(R.price_range_by_area)
area_extent = _job(R.area_extent)
large_flat_count = _job(R.large_flat_count)
sales_by_area = _job(R.sales_by_area)
town_liquidity = _job(R.town_liquidity)
price_per_sqm = _job(R.price_per_sqm)
modal_type_by_year = _job(R.modal_type_by_year)
monthly_revenue_growth = _job(R.monthly_revenue_growth)
town_market_share = _job(R.town_market_share)
storey_premium = _job(R.storey_premium)
lease_depreciation = _job(R.lease_depreciation)
town_price_quartiles_approx = _job(R.town_price_quartiles)
town_yearly_price_growth = _job(R.town_yearly_price_growth)
flat_type_price_per_sqm_trend = _job(R.flat_type_price_per_sqm_trend)


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales more than 2.5 sample standard deviations above their town-and-type mean."""
    # Statistics and outliers both read the numbered sales.
    return R.price_outliers(materialize(number_sales(distinct_stored_rows(read_table(spark, tables_dir, "resale_raw"))), "numbered-sales"))


# ---------------------------------------------------------------------------
# The same reports stated in plain DuckDB SQL over the raw table, used to test
# the jobs above against an independent engine.

_TIE = (
    "month ASC NULLS FIRST, town ASC NULLS FIRST, street_name ASC NULLS FIRST, block ASC NULLS FIRST, "
    "flat_type ASC NULLS FIRST, flat_model ASC NULLS FIRST, storey_range ASC NULLS FIRST, "
    "floor_area_sqm ASC NULLS FIRST, lease_commence_date ASC NULLS FIRST, remaining_lease ASC NULLS FIRST"
)
_DEAREST = f"resale_price DESC NULLS LAST, {_TIE}"
_PPS = sql_price_per_sqm("resale_price", "floor_area_sqm")

PRICIEST_TOWNS_SQL = f"""
WITH {SQL_SALES}
SELECT town, {sql_round2('AVG(resale_price)')} AS avg_price
FROM sales GROUP BY town
ORDER BY avg_price DESC NULLS LAST, town ASC NULLS FIRST LIMIT 10
"""

CHEAPEST_TOWNS_SQL = f"""
WITH {SQL_SALES}
SELECT town, {sql_round2('AVG(resale_price)')} AS avg_price
FROM sales GROUP BY town
ORDER BY avg_price ASC NULLS FIRST, town ASC NULLS FIRST LIMIT 10
"""

TOP_SALES_SQL = f"""
WITH {SQL_SALES}
SELECT month, {sql_month_year('month')} AS year, {sql_month_number('month')} AS month_num,
       {sql_quarter(sql_month_number('month'))} AS quarter,
       town, street_name, block, flat_type, flat_model, storey_range, floor_area_sqm,
       lease_commence_date, remaining_lease, resale_price
FROM sales ORDER BY {_DEAREST} LIMIT 20
"""

TOP_SALES_PER_YEAR_SQL = f"""
WITH {SQL_SALES},
dated AS (SELECT *, {sql_month_year('month')} AS year FROM sales),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY {_DEAREST}) AS rn
  FROM dated WHERE year IS NOT NULL
)
SELECT year, town, flat_type, floor_area_sqm, resale_price FROM ranked WHERE rn <= 2
ORDER BY year, resale_price DESC NULLS LAST
"""

MODAL_TYPE_BY_TOWN_SQL = f"""
WITH {SQL_SALES},
counts AS (SELECT town, flat_type, COUNT(*) AS flat_count FROM sales GROUP BY town, flat_type),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY town ORDER BY flat_count DESC, flat_type ASC NULLS FIRST) AS rn
  FROM counts
)
SELECT town, flat_type, CAST(flat_count AS BIGINT) AS flat_count FROM ranked WHERE rn = 1
ORDER BY town ASC NULLS FIRST
"""

MODAL_FLOOR_BY_TOWN_SQL = f"""
WITH {SQL_SALES},
counts AS (
  SELECT town, {sql_floor_group('storey_range')} AS floor_group, COUNT(*) AS count_flat
  FROM sales GROUP BY ALL
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY town ORDER BY count_flat DESC, floor_group ASC) AS rn
  FROM counts
)
SELECT town, floor_group, CAST(count_flat AS BIGINT) AS count_flat FROM ranked WHERE rn = 1
ORDER BY town ASC NULLS FIRST
"""

PRICE_BY_TOWN_TYPE_SQL = f"""
WITH {SQL_SALES}
SELECT town, flat_type, {sql_round2('AVG(resale_price)')} AS avg_price
FROM sales GROUP BY town, flat_type
ORDER BY town ASC NULLS FIRST, flat_type ASC NULLS FIRST
"""

PRICIEST_STREET_SQL = f"""
WITH {SQL_SALES},
means AS (SELECT town, street_name, AVG(resale_price) AS mean_price FROM sales GROUP BY town, street_name),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY town ORDER BY mean_price DESC NULLS LAST, street_name ASC NULLS FIRST) AS rn
  FROM means
)
SELECT street_name, town, {sql_round2('mean_price')} AS avg_price FROM ranked WHERE rn = 1
ORDER BY avg_price DESC NULLS LAST, town ASC NULLS FIRST
"""

YEARLY_PRICE_GROWTH_SQL = f"""
WITH {SQL_SALES},
yearly AS (
  SELECT {sql_month_year('month')} AS year, {sql_round2('AVG(resale_price)')} AS avg_price
  FROM sales WHERE {sql_month_year('month')} IS NOT NULL GROUP BY 1
),
lagged AS (SELECT *, LAG(avg_price) OVER (ORDER BY year) AS prev_year_avg_price FROM yearly)
SELECT year, avg_price, prev_year_avg_price,
       CASE WHEN prev_year_avg_price <> 0 THEN
         {sql_round2('(avg_price - prev_year_avg_price) / prev_year_avg_price * 100')} END AS pct_change
FROM lagged ORDER BY year
"""

PRICE_RANGE_BY_AREA_SQL = f"""
WITH {SQL_SALES}
SELECT {sql_area_group('floor_area_sqm')} AS area_group, MAX(resale_price) - MIN(resale_price) AS price_range
FROM sales GROUP BY 1 ORDER BY price_range DESC NULLS LAST, area_group
"""

AREA_EXTENT_SQL = f"""
WITH {SQL_SALES},
flats AS (SELECT DISTINCT flat_type, flat_model, storey_range, floor_area_sqm FROM sales)
SELECT CAST(MIN(floor_area_sqm) AS DOUBLE) AS min_area, CAST(MAX(floor_area_sqm) AS DOUBLE) AS max_area FROM flats
"""

LARGE_FLAT_COUNT_SQL = f"""
WITH {SQL_SALES},
flats AS (SELECT DISTINCT flat_type, flat_model, storey_range, floor_area_sqm FROM sales)
SELECT CAST(COUNT(*) FILTER (WHERE floor_area_sqm >= 200) AS BIGINT) AS total_flats FROM flats
"""

SALES_BY_AREA_SQL = f"""
WITH {SQL_SALES}
SELECT {sql_area_group('floor_area_sqm')} AS area_group, CAST(COUNT(*) AS BIGINT) AS num_transactions
FROM sales GROUP BY 1 ORDER BY num_transactions DESC, area_group
"""

TOWN_LIQUIDITY_SQL = f"""
WITH {SQL_SALES}
SELECT town, CAST(COUNT(*) AS BIGINT) AS transaction_count
FROM sales GROUP BY town ORDER BY transaction_count DESC, town ASC NULLS FIRST
"""

PRICE_PER_SQM_SQL = f"""
WITH {SQL_SALES}
SELECT town, {sql_round2(f'AVG({_PPS})')} AS avg_price_per_sqm
FROM sales GROUP BY town ORDER BY avg_price_per_sqm DESC NULLS LAST, town ASC NULLS FIRST
"""

MODAL_TYPE_BY_YEAR_SQL = f"""
WITH {SQL_SALES},
counts AS (
  SELECT {sql_month_year('month')} AS year, flat_type, COUNT(*) AS transaction_count
  FROM sales WHERE {sql_month_year('month')} IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY year ORDER BY transaction_count DESC, flat_type ASC NULLS FIRST) AS rn
  FROM counts
)
SELECT year, flat_type, CAST(transaction_count AS BIGINT) AS transaction_count FROM ranked WHERE rn = 1
ORDER BY year
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH {SQL_SALES},
monthly AS (
  SELECT {sql_month_year('month')} AS year, {sql_month_number('month')} AS month_num,
         CAST(COUNT(*) AS BIGINT) AS total_transactions, CAST(SUM(resale_price) AS DOUBLE) AS total_revenue
  FROM sales WHERE {sql_month_year('month')} IS NOT NULL GROUP BY 1, 2
),
lagged AS (SELECT *, LAG(total_revenue) OVER (ORDER BY year, month_num) AS prev_revenue FROM monthly)
SELECT year, month_num, total_transactions, total_revenue, prev_revenue,
       CASE WHEN prev_revenue <> 0 THEN
         {sql_round2('(total_revenue - prev_revenue) / prev_revenue * 100')} END AS revenue_growth_pct
FROM lagged WHERE prev_revenue IS NOT NULL ORDER BY year, month_num
"""

TOWN_MARKET_SHARE_SQL = f"""
WITH {SQL_SALES},
towns AS (SELECT town, CAST(SUM(resale_price) AS DOUBLE) AS town_revenue FROM sales GROUP BY town),
ranked AS (
  SELECT CAST(DENSE_RANK() OVER (ORDER BY town_revenue DESC NULLS LAST) AS INTEGER) AS rank,
         town, town_revenue, SUM(town_revenue) OVER () AS grand_total
  FROM towns
)
SELECT rank, town, town_revenue, grand_total,
       CASE WHEN grand_total <> 0 THEN {sql_round2('town_revenue / grand_total * 100')} END AS market_share_pct
FROM ranked ORDER BY rank, town ASC NULLS FIRST
"""

STOREY_PREMIUM_SQL = f"""
WITH {SQL_SALES}
SELECT town,
  {sql_round2(f"AVG(CASE WHEN storey_range IN ('01 TO 03', '04 TO 06') THEN {_PPS} END)")} AS low_floor_sqm_price,
  {sql_round2(f"AVG(CASE WHEN storey_range IN ('07 TO 09', '10 TO 12', '13 TO 15') THEN {_PPS} END)")} AS mid_floor_sqm_price,
  {sql_round2(f"AVG(CASE WHEN storey_range IS NOT NULL AND storey_range NOT IN ('01 TO 03', '04 TO 06', '07 TO 09', '10 TO 12', '13 TO 15') THEN {_PPS} END)")} AS high_floor_sqm_price
FROM sales GROUP BY town ORDER BY town ASC NULLS FIRST
"""

LEASE_DEPRECIATION_SQL = f"""
WITH {SQL_SALES}
SELECT {sql_lease_status('remaining_lease')} AS lease_status, CAST(COUNT(*) AS BIGINT) AS total_sales,
       {sql_round2(f'AVG({_PPS})')} AS avg_price_per_sqm
FROM sales GROUP BY 1 ORDER BY lease_status
"""


def _yearly_trend_sql(group_col: str, value: str, value_name: str) -> str:
    year = sql_month_year("month")
    return f"""
WITH {SQL_SALES},
yearly AS (
  SELECT {group_col}, {year} AS year, CAST(COUNT(*) AS BIGINT) AS sales,
         {sql_round2(f'AVG({value})')} AS {value_name}
  FROM sales WHERE {year} IS NOT NULL GROUP BY 1, 2
),
lagged AS (SELECT *, LAG({value_name}) OVER (PARTITION BY {group_col} ORDER BY year) AS prev_{value_name} FROM yearly)
SELECT *, CASE WHEN prev_{value_name} <> 0 THEN
  {sql_round2(f'({value_name} - prev_{value_name}) / prev_{value_name} * 100')} END AS pct_change
FROM lagged ORDER BY {group_col} ASC NULLS FIRST, year
"""


TOWN_YEARLY_PRICE_GROWTH_SQL = _yearly_trend_sql("town", "resale_price", "avg_price")
FLAT_TYPE_PRICE_PER_SQM_TREND_SQL = _yearly_trend_sql("flat_type", _PPS, "avg_price_per_sqm")
