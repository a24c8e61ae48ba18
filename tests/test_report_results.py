"""The market reports on five sales, with results worked out by hand."""

import pytest
from sales import sale, sales_table

from tessera.plans import reports as R

ROWS = [
    sale(town="A"),
    sale(town="A"),  # a copy, so the same sale
    sale(town="A", month="2020-02", flat_type="4 ROOM", street_name="OAK ST", storey_range="10 TO 12", floor_area_sqm=100.0,
         remaining_lease="95 years", resale_price=500000.0),
    sale(town="B", month="2021-01", street_name="ASH ST", storey_range="13 TO 15", floor_area_sqm=50.0, remaining_lease="45 years",
         resale_price=200000.0),
    sale(town="B", month="2021-01", street_name="ASH ST", storey_range="01 TO 03", floor_area_sqm=75.0,
         remaining_lease="70 years 01 month", resale_price=240000.0),
    sale(town=None, month=None, street_name="IVY ST", storey_range=None, floor_area_sqm=250.0, remaining_lease=None, resale_price=None),
]

RESULTS = {
    "priciest_towns": [("A", 425000), ("B", 220000), (None, None)],
    "cheapest_towns": [(None, None), ("B", 220000), ("A", 425000)],
    "top_sales_per_year": [
        (2020, "A", "4 ROOM", 100, 500000), (2020, "A", "3 ROOM", 70, 350000), (2021, "B", "3 ROOM", 75, 240000), (2021, "B", "3 ROOM", 50, 200000)
    ],
    "modal_type_by_town": [(None, "3 ROOM", 1), ("A", "3 ROOM", 1), ("B", "3 ROOM", 2)],
    "modal_floor_by_town": [(None, "High Floor", 1), ("A", "Low Floor", 1), ("B", "High Floor", 1)],
    "price_by_town_type": [(None, "3 ROOM", None), ("A", "3 ROOM", 350000), ("A", "4 ROOM", 500000), ("B", "3 ROOM", 220000)],
    "priciest_street": [("OAK ST", "A", 500000), ("ASH ST", "B", 220000), ("IVY ST", None, None)],
    "yearly_price_growth": [(2020, 425000, None, None), (2021, 220000, 425000, -48.24)],
    "price_range_by_area": [("70-79 sqm", 110000), ("< 70 sqm", 0), (">= 90 sqm", 0)],
    "area_extent": [(50, 250)],
    "large_flat_count": [(1,)],
    "sales_by_area": [("70-79 sqm", 2), (">= 90 sqm", 2), ("< 70 sqm", 1)],
    "town_liquidity": [("A", 2), ("B", 2), (None, 1)],
    "price_per_sqm": [("A", 5000), ("B", 3600), (None, None)],
    "modal_type_by_year": [(2020, "3 ROOM", 1), (2021, "3 ROOM", 2)],
    "monthly_revenue_growth": [(2020, 2, 1, 500000, 350000, 42.86), (2021, 1, 2, 440000, 500000, -12)],
    "town_market_share": [(1, "A", 850000, 1290000, 65.89), (2, "B", 440000, 1290000, 34.11), (3, None, None, 1290000, None)],
    "storey_premium": [(None, None, None, None), ("A", 5000, 5000, None), ("B", 3200, 4000, None)],
    "lease_depreciation": [
        (R.P.LEASE_STATUS_LABELS[0], 1, 5000), (R.P.LEASE_STATUS_LABELS[1], 1, 3200), (R.P.LEASE_STATUS_LABELS[2], 1, 5000), (R.P.LEASE_STATUS_LABELS[3], 2, 4000)
    ],
}


@pytest.fixture(scope="module")
def sales(spark):
    return R.sales_from_raw(sales_table(spark, ROWS)).cache()


@pytest.mark.parametrize("name", RESULTS)
def test_report(sales, name):
    found = [tuple(r) for r in R.REPORTS[name](sales).collect()]
    assert found == RESULTS[name]


def test_dearest_sales(sales):
    first, *_, last = R.top_sales(sales).collect()
    assert (first.month, first.year, first.month_num, first.quarter, first.town, first.resale_price) == ("2020-02", 2020, 2, 1, "A", 500000)
    assert (last.town, last.year, last.resale_price) == (None, None, None)


def test_price_outliers(spark):
    rows = [(i, "A", "3 ROOM", 100.0) for i in range(11)] + [(11, "A", "3 ROOM", 220.0), (12, "B", "3 ROOM", 900.0), (13, None, "3 ROOM", 9e9)]
    (found,) = R.price_outliers(spark.createDataFrame(rows, "transaction_id long, town string, flat_type string, resale_price double")).collect()
    # Mean 110; the squares sum to 11 * 10**2 + 110**2 = 13,200, so the deviation is the root of 1,200.
    assert tuple(found) == (11, "A", "3 ROOM", 220.0, 110.0, 34.64, 3.18)
