"""The twenty-one market reports.

Each report is a function of a ``sales`` DataFrame holding one row per sale
with the eleven sale columns; ``sales_from_raw`` turns the raw history into
that shape by removing exact copies, and ``tessera.plans.star_jobs`` produces
the same shape by joining the star back together. Grouping keys compare text
exactly and treat NULL as a group. Averages, ratios and percentages are
rounded to two places (half away from zero); sums, counts and extremes are
not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.operators.dedupe import distinct_rows
from tessera.operators.ranking import group_mode, pct_change, top_n_per_group, with_previous


def sales_from_raw(raw: DataFrame) -> DataFrame:
    """Sales are the distinct raw rows: exact copies count once."""
    return distinct_rows(raw)


def _avg_price(group_cols: list[str], sales: DataFrame) -> DataFrame:
    return sales.groupBy(*group_cols).agg(F.round(F.avg("resale_price"), 2).alias("avg_price"))


def priciest_towns(sales: DataFrame, n: int = 10) -> DataFrame:
    """The n towns with the highest rounded mean price."""
    return (
        _avg_price(["town"], sales)
        .orderBy(F.col("avg_price").desc_nulls_last(), F.col("town").asc_nulls_first())
        .limit(n)
    )


def cheapest_towns(sales: DataFrame, n: int = 10) -> DataFrame:
    """The n towns with the lowest rounded mean price (NULL means first)."""
    return (
        _avg_price(["town"], sales)
        .orderBy(F.col("avg_price").asc_nulls_first(), F.col("town").asc_nulls_first())
        .limit(n)
    )


# Tie-breakers after price that order distinct sales totally.
SALE_TIE_ORDER = [
    "month",
    "town",
    "street_name",
    "block",
    "flat_type",
    "flat_model",
    "storey_range",
    "floor_area_sqm",
    "lease_commence_date",
    "remaining_lease",
]


def _dearest_first():
    return [F.col("resale_price").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in SALE_TIE_ORDER
    ]


def top_sales(sales: DataFrame, n: int = 20) -> DataFrame:
    """The n dearest sales with every location, flat, lease and time attribute."""
    month_num = P.month_number("month")
    return (
        sales.orderBy(*_dearest_first())
        .limit(n)
        .select(
            "month",
            P.month_year("month").alias("year"),
            month_num.alias("month_num"),
            P.quarter_of(month_num).alias("quarter"),
            "town",
            "street_name",
            "block",
            "flat_type",
            "flat_model",
            "storey_range",
            "floor_area_sqm",
            "lease_commence_date",
            "remaining_lease",
            "resale_price",
        )
    )


def top_sales_per_year(sales: DataFrame, n: int = 2) -> DataFrame:
    """The n dearest sales of each sale year (unparsable months left out)."""
    dated = sales.withColumn("year", P.month_year("month")).where(F.col("year").isNotNull())
    return top_n_per_group(dated, ["year"], _dearest_first(), n).select(
        "year", "town", "flat_type", "floor_area_sqm", "resale_price"
    ).orderBy("year", F.col("resale_price").desc_nulls_last())


def modal_type_by_town(sales: DataFrame) -> DataFrame:
    """The most-sold flat type of each town."""
    return group_mode(sales, ["town"], "flat_type", "flat_count").select(
        "town", "flat_type", "flat_count"
    ).orderBy(F.col("town").asc_nulls_first())


def modal_floor_by_town(sales: DataFrame) -> DataFrame:
    """The most common floor group (Low, Mid, High Floor) of each town."""
    banded = sales.select("town", P.floor_group("storey_range").alias("floor_group"))
    return group_mode(banded, ["town"], "floor_group", "count_flat").select(
        "town", "floor_group", "count_flat"
    ).orderBy(F.col("town").asc_nulls_first())


def price_by_town_type(sales: DataFrame) -> DataFrame:
    """Rounded mean price per town and flat type."""
    return _avg_price(["town", "flat_type"], sales).orderBy(
        F.col("town").asc_nulls_first(), F.col("flat_type").asc_nulls_first()
    )


def priciest_street(sales: DataFrame) -> DataFrame:
    """The street of each town with the highest unrounded mean price."""
    means = sales.groupBy("town", "street_name").agg(F.avg("resale_price").alias("_mean"))
    best = top_n_per_group(
        means, ["town"], [F.col("_mean").desc_nulls_last(), F.col("street_name").asc_nulls_first()], 1
    )
    return best.select(
        "street_name", "town", F.round("_mean", 2).alias("avg_price")
    ).orderBy(F.col("avg_price").desc_nulls_last(), F.col("town").asc_nulls_first())


def yearly_price_growth(sales: DataFrame) -> DataFrame:
    """Rounded mean price per year and its percent change on the previous year present."""
    yearly = (
        sales.withColumn("year", P.month_year("month"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.round(F.avg("resale_price"), 2).alias("avg_price"))
    )
    return (
        with_previous(yearly, ["year"], "avg_price", "prev_year_avg_price")
        .withColumn("pct_change", pct_change(F.col("avg_price"), F.col("prev_year_avg_price")))
        .orderBy("year")
    )


def price_range_by_area(sales: DataFrame) -> DataFrame:
    """Largest minus smallest price within each floor-area band."""
    return (
        sales.groupBy(P.area_group("floor_area_sqm").alias("area_group"))
        .agg((F.max("resale_price") - F.min("resale_price")).alias("price_range"))
        .orderBy(F.col("price_range").desc_nulls_last(), "area_group")
    )


def flat_members(sales: DataFrame) -> DataFrame:
    """Distinct flat combinations (the flat dimension without keys)."""
    return sales.select("flat_type", "flat_model", "storey_range", "floor_area_sqm").distinct()


def area_extent(sales: DataFrame) -> DataFrame:
    """Smallest and largest floor area among flat dimension rows."""
    flats = flat_members(sales)
    return flats.agg(
        F.min("floor_area_sqm").cast("double").alias("min_area"),
        F.max("floor_area_sqm").cast("double").alias("max_area"),
    )


def large_flat_count(sales: DataFrame, min_area: float = 200.0) -> DataFrame:
    """Number of flat dimension rows (not sales) with at least ``min_area`` square metres."""
    flats = flat_members(sales)
    return flats.agg(F.count_if(F.col("floor_area_sqm") >= min_area).cast("long").alias("total_flats"))


def sales_by_area(sales: DataFrame) -> DataFrame:
    """Number of sales per floor-area band, most first."""
    return (
        sales.groupBy(P.area_group("floor_area_sqm").alias("area_group"))
        .agg(F.count(F.lit(1)).cast("long").alias("num_transactions"))
        .orderBy(F.col("num_transactions").desc(), "area_group")
    )


def town_liquidity(sales: DataFrame) -> DataFrame:
    """Number of sales per town, most first."""
    return (
        sales.groupBy("town")
        .agg(F.count(F.lit(1)).cast("long").alias("transaction_count"))
        .orderBy(F.col("transaction_count").desc(), F.col("town").asc_nulls_first())
    )


def price_per_sqm(sales: DataFrame) -> DataFrame:
    """Mean of per-sale price per square metre in each town (not a ratio of sums)."""
    return (
        sales.groupBy("town")
        .agg(F.round(F.avg(P.price_per_sqm("resale_price", "floor_area_sqm")), 2).alias("avg_price_per_sqm"))
        .orderBy(F.col("avg_price_per_sqm").desc_nulls_last(), F.col("town").asc_nulls_first())
    )


def modal_type_by_year(sales: DataFrame) -> DataFrame:
    """The most-sold flat type of each sale year."""
    dated = sales.select(P.month_year("month").alias("year"), "flat_type").where(F.col("year").isNotNull())
    return group_mode(dated, ["year"], "flat_type", "transaction_count").select(
        "year", "flat_type", "transaction_count"
    ).orderBy("year")


def monthly_revenue_growth(sales: DataFrame) -> DataFrame:
    """Monthly count and revenue with percent growth on the previous month present."""
    monthly = (
        sales.select(
            P.month_year("month").alias("year"),
            P.month_number("month").alias("month_num"),
            "resale_price",
        )
        .where(F.col("year").isNotNull())
        .groupBy("year", "month_num")
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_transactions"),
            F.sum("resale_price").alias("total_revenue"),
        )
    )
    return (
        with_previous(monthly, ["year", "month_num"], "total_revenue", "prev_revenue")
        .where(F.col("prev_revenue").isNotNull())
        .withColumn("revenue_growth_pct", pct_change(F.col("total_revenue"), F.col("prev_revenue")))
        .orderBy("year", "month_num")
    )


def town_market_share(sales: DataFrame) -> DataFrame:
    """Town revenue, grand total, percent share and dense rank by revenue."""
    towns = sales.groupBy("town").agg(F.sum("resale_price").alias("town_revenue"))
    everything = Window.partitionBy()
    ranked = towns.select(
        F.dense_rank().over(Window.orderBy(F.col("town_revenue").desc_nulls_last())).cast("int").alias("rank"),
        "town",
        "town_revenue",
        F.sum("town_revenue").over(everything).alias("grand_total"),
    )
    return ranked.withColumn(
        "market_share_pct",
        F.round(F.when(F.col("grand_total") != 0, F.col("town_revenue") / F.col("grand_total") * 100), 2),
    ).orderBy("rank", F.col("town").asc_nulls_first())


def storey_premium(sales: DataFrame) -> DataFrame:
    """Mean price per square metre in low, mid and high storey bands, per town."""
    ratio = P.price_per_sqm("resale_price", "floor_area_sqm")
    band = P.storey_band("storey_range")
    return (
        sales.groupBy("town")
        .agg(
            *[
                F.round(F.avg(F.when(band == name, ratio)), 2).alias(f"{name}_floor_sqm_price")
                for name in ("low", "mid", "high")
            ]
        )
        .orderBy(F.col("town").asc_nulls_first())
    )


def lease_depreciation(sales: DataFrame) -> DataFrame:
    """Sales and mean price per square metre by band of remaining lease years."""
    return (
        sales.groupBy(P.lease_status("remaining_lease").alias("lease_status"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_sales"),
            F.round(F.avg(P.price_per_sqm("resale_price", "floor_area_sqm")), 2).alias("avg_price_per_sqm"),
        )
        .orderBy("lease_status")
    )


def price_outliers(numbered_sales: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Sales priced above mean + threshold x sample stddev of their town and flat type.

    Group statistics are one partial aggregation; the small statistics table
    is joined back on the two keys (Spark broadcasts it when its measured size
    allows, else shuffles both sides on the keys). Sales with a NULL town or
    flat type belong to no group and the inner equi-join drops them.
    """
    stats = (
        numbered_sales.where(F.col("town").isNotNull() & F.col("flat_type").isNotNull())
        .groupBy("town", "flat_type")
        .agg(F.avg("resale_price").alias("_mean"), F.stddev_samp("resale_price").alias("_std"))
        .where(F.col("_std") > 0)
    )
    joined = numbered_sales.join(stats, ["town", "flat_type"])
    return (
        joined.where(F.col("resale_price") > F.col("_mean") + threshold * F.col("_std"))
        .select(
            "transaction_id",
            "town",
            "flat_type",
            "resale_price",
            F.round("_mean", 2).alias("mean_price"),
            F.round("_std", 2).alias("std_price"),
            F.round((F.col("resale_price") - F.col("_mean")) / F.col("_std"), 2).alias("z_score"),
        )
        .orderBy(F.col("z_score").desc(), "transaction_id")
    )


def town_price_quartiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of price per town from a mergeable sketch."""
    q = F.percentile_approx("resale_price", [0.25, 0.5, 0.75], accuracy)
    return (
        sales.groupBy("town")
        .agg(F.count(F.lit(1)).cast("long").alias("sales"), q.alias("_q"))
        .select(
            "town",
            "sales",
            F.col("_q").getItem(0).cast("double").alias("p25"),
            F.col("_q").getItem(1).cast("double").alias("p50"),
            F.col("_q").getItem(2).cast("double").alias("p75"),
        )
        .orderBy(F.col("town").asc_nulls_first())
    )


def _yearly_trend(sales: DataFrame, group_col: str, value: F.Column, value_name: str) -> DataFrame:
    dated = sales.withColumn("year", P.month_year("month")).where(F.col("year").isNotNull())
    yearly = dated.groupBy(group_col, "year").agg(
        F.count(F.lit(1)).cast("long").alias("sales"), F.round(F.avg(value), 2).alias(value_name)
    )
    # One row per group and year: the window holds a handful of years per group.
    prev = F.lag(value_name).over(Window.partitionBy(group_col).orderBy("year"))
    return (
        yearly.withColumn(f"prev_{value_name}", prev)
        .withColumn("pct_change", pct_change(F.col(value_name), F.col(f"prev_{value_name}")))
        .orderBy(F.col(group_col).asc_nulls_first(), "year")
    )


def town_yearly_price_growth(sales: DataFrame) -> DataFrame:
    """Per town and year: sales, rounded mean price, the town's previous year present, percent change."""
    return _yearly_trend(sales, "town", F.col("resale_price"), "avg_price")


def flat_type_price_per_sqm_trend(sales: DataFrame) -> DataFrame:
    """Per flat type and year: sales and rounded mean price per square metre, with percent change."""
    return _yearly_trend(
        sales, "flat_type", P.price_per_sqm("resale_price", "floor_area_sqm"), "avg_price_per_sqm"
    )


# Report name -> function of the sales table, for running the whole suite.
REPORTS = {
    "priciest_towns": priciest_towns,
    "cheapest_towns": cheapest_towns,
    "top_sales": top_sales,
    "top_sales_per_year": top_sales_per_year,
    "modal_type_by_town": modal_type_by_town,
    "modal_floor_by_town": modal_floor_by_town,
    "price_by_town_type": price_by_town_type,
    "priciest_street": priciest_street,
    "yearly_price_growth": yearly_price_growth,
    "price_range_by_area": price_range_by_area,
    "area_extent": area_extent,
    "large_flat_count": large_flat_count,
    "sales_by_area": sales_by_area,
    "town_liquidity": town_liquidity,
    "price_per_sqm": price_per_sqm,
    "modal_type_by_year": modal_type_by_year,
    "monthly_revenue_growth": monthly_revenue_growth,
    "town_market_share": town_market_share,
    "storey_premium": storey_premium,
    "lease_depreciation": lease_depreciation,
}
