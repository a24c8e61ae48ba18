"""Report tables that are renewed whenever new sales have been merged into the star."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.star import sales_from_star
from tessera.plans import reports as R
from tessera.plans.star_feed import merge_feed_delivery
from tessera.plans.star_jobs import read_star, write_star
from tessera.session import fresh_dir, materialize
from tessera.sources.tables import read_table

# The columns of all reports side by side.
REPORT_COLUMNS = {
    "town": "string",
    "avg_price": "double",
    "month": "string",
    "year": "int",
    "month_num": "int",
    "quarter": "int",
    "street_name": "string",
    "block": "string",
    "flat_type": "string",
    "flat_model": "string",
    "storey_range": "string",
    "floor_area_sqm": "double",
    "lease_commence_date": "int",
    "remaining_lease": "string",
    "resale_price": "double",
    "flat_count": "bigint",
    "floor_group": "string",
    "count_flat": "bigint",
    "prev_year_avg_price": "double",
    "pct_change": "double",
    "area_group": "string",
    "price_range": "double",
    "min_area": "double",
    "max_area": "double",
    "total_flats": "bigint",
    "num_transactions": "bigint",
    "transaction_count": "bigint",
    "avg_price_per_sqm": "double",
    "total_transactions": "bigint",
    "total_revenue": "double",
    "prev_revenue": "double",
    "revenue_growth_pct": "double",
    "rank": "int",
    "town_revenue": "double",
    "grand_total": "double",
    "market_share_pct": "double",
    "low_floor_sqm_price": "double",
    "mid_floor_sqm_price": "double",
    "high_floor_sqm_price": "double",
    "lease_status": "string",
    "total_sales": "bigint",
    "transaction_id": "bigint",
    "mean_price": "double",
    "std_price": "double",
    "z_score": "double",
}
REPORTS_AT_ONCE = 4


def refresh_reports(spark: SparkSession, star_dir: str, reports_dir: str) -> dict[str, DataFrame]:
    """Run every market report on the star and replace its table below ``reports_dir``.

    All reports are computed before the first table is replaced, so that a run
    that fails on the way leaves the earlier tables as they were. The flat
    reports read the flats of current sales: the flat dimension also keeps
    members whose sales were corrected since.
    """
    sales = materialize(sales_from_star(read_star(spark, star_dir), keep_id=True), "report-sales")
    plain = sales.drop("transaction_id")
    reports = {name: report(plain) for name, report in R.REPORTS.items()} | {"price_outliers": R.price_outliers(sales)}

    def stage(name: str) -> DataFrame:
        return materialize(reports[name], f"report-{name}")

    def replace(name: str) -> DataFrame:
        staged[name].write.mode("overwrite").parquet(f"{reports_dir}/{name}")
        return spark.read.schema(staged[name].schema).parquet(f"{reports_dir}/{name}")

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        staged = dict(zip(reports, pool.map(stage, reports)))
        return dict(zip(reports, pool.map(replace, reports)))


def one_report_table(reports: dict[str, DataFrame]) -> DataFrame:
    """The rows of all reports in one table; columns that a report lacks are NULL."""
    parts = [
        df.select(
            F.lit(name).alias("report"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REPORT_COLUMNS.items()],
        )
        for name, df in reports.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def market_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star, merge the feed into it and renew all report tables; return their rows."""
    work = fresh_dir(spark, "refresh")
    write_star(spark, read_table(spark, tables_dir, "resale_raw"), f"{work}/star")
    merge_feed_delivery(spark, f"{work}/star", read_table(spark, tables_dir, "resale_feed"))
    return one_report_table(refresh_reports(spark, f"{work}/star", f"{work}/reports"))
