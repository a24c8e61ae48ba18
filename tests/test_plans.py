"""Physical plans keep the shapes the jobs rely on at scale."""

import pytest

from tessera.plans import market, profiling
from tessera.streaming import feed


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("job", [market.top_sales_per_year, market.modal_type_by_town, market.priciest_street,
                                 market.modal_type_by_year, market.modal_floor_by_town])
def test_per_group_top_n_trims_before_the_shuffle(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [market.top_sales, market.priciest_towns, profiling.table_preview])
def test_global_top_k_is_a_bounded_sort(spark, sf0001, job):
    df = job(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


REPORT_JOBS = [
    market.priciest_towns, market.cheapest_towns, market.top_sales, market.top_sales_per_year,
    market.modal_type_by_town, market.modal_floor_by_town, market.price_by_town_type, market.priciest_street,
    market.yearly_price_growth, market.price_range_by_area, market.area_extent, market.large_flat_count,
    market.sales_by_area, market.town_liquidity, market.price_per_sqm, market.modal_type_by_year,
    market.monthly_revenue_growth, market.town_market_share, market.storey_premium, market.lease_depreciation,
    market.town_price_quartiles_approx, market.price_outliers,
]


@pytest.mark.parametrize("job", REPORT_JOBS, ids=[j.__name__ for j in REPORT_JOBS])
def test_reports_run_without_python_workers(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_feed_versions_are_reduced_map_side(spark, sf0001):
    from tessera.sources.tables import read_table

    plan = _plan(feed.latest_versions(read_table(spark, sf0001, "resale_feed")))
    assert "partial_max" in plan
