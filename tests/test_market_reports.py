"""Each market report matches the same report written in DuckDB SQL."""

import pytest

from tessera.plans import market

from oracle import assert_matches_sql

REPORTS = [
    ("priciest_towns", market.priciest_towns, market.PRICIEST_TOWNS_SQL),
    ("cheapest_towns", market.cheapest_towns, market.CHEAPEST_TOWNS_SQL),
    ("top_sales", market.top_sales, market.TOP_SALES_SQL),
    ("top_sales_per_year", market.top_sales_per_year, market.TOP_SALES_PER_YEAR_SQL),
    ("modal_type_by_town", market.modal_type_by_town, market.MODAL_TYPE_BY_TOWN_SQL),
    ("modal_floor_by_town", market.modal_floor_by_town, market.MODAL_FLOOR_BY_TOWN_SQL),
    ("price_by_town_type", market.price_by_town_type, market.PRICE_BY_TOWN_TYPE_SQL),
    ("priciest_street", market.priciest_street, market.PRICIEST_STREET_SQL),
    ("yearly_price_growth", market.yearly_price_growth, market.YEARLY_PRICE_GROWTH_SQL),
    ("price_range_by_area", market.price_range_by_area, market.PRICE_RANGE_BY_AREA_SQL),
    ("area_extent", market.area_extent, market.AREA_EXTENT_SQL),
    ("large_flat_count", market.large_flat_count, market.LARGE_FLAT_COUNT_SQL),
    ("sales_by_area", market.sales_by_area, market.SALES_BY_AREA_SQL),
    ("town_liquidity", market.town_liquidity, market.TOWN_LIQUIDITY_SQL),
    ("price_per_sqm", market.price_per_sqm, market.PRICE_PER_SQM_SQL),
    ("modal_type_by_year", market.modal_type_by_year, market.MODAL_TYPE_BY_YEAR_SQL),
    ("monthly_revenue_growth", market.monthly_revenue_growth, market.MONTHLY_REVENUE_GROWTH_SQL),
    ("town_market_share", market.town_market_share, market.TOWN_MARKET_SHARE_SQL),
    ("storey_premium", market.storey_premium, market.STOREY_PREMIUM_SQL),
    ("lease_depreciation", market.lease_depreciation, market.LEASE_DEPRECIATION_SQL),
    ("town_yearly_price_growth", market.town_yearly_price_growth, market.TOWN_YEARLY_PRICE_GROWTH_SQL),
    ("flat_type_price_per_sqm_trend", market.flat_type_price_per_sqm_trend,
     market.FLAT_TYPE_PRICE_PER_SQM_TREND_SQL),
]


@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql, ordered=True)


@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_on_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), odd, sql, ordered=True)
