"""Monthly revenue after each delivery equals the whole state worked out anew."""

import datetime as dt

import pytest
from oracle import assert_matches_sql
from sales import feed_table, sale

from tessera.plans import revenue_revisions as V


def test_corrections_move_revenue_between_months(spark):
    rows = [(1, 1, dt.datetime(2024, 7, 1), *sale(resale_price=100.0)), (2, 1, dt.datetime(2024, 7, 1), *sale(resale_price=None)),
            (1, 3, dt.datetime(2024, 7, 9), *sale(month="2020-02", resale_price=50.0)), (3, 2, dt.datetime(2024, 7, 5), *sale(month="x"))]
    found = {tuple(r) for r in V.revenue_revisions(feed_table(spark, rows + rows[:1])).collect()}
    assert found == {(2020, 1, 1, 2, 100.0, None), (2020, 1, 2, 2, 100.0, None), (2020, 1, 3, 1, None, None), (2020, 2, 3, 1, 50.0, 100.0)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, tables):
    assert_matches_sql(V.monthly_revenue_revisions(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", V.MONTHLY_REVENUE_REVISIONS_SQL)
