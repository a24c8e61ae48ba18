"""Standardised sales have one spelling, once each."""

import pytest
from oracle import assert_matches_sql
from sales import sale, sales_table

from tessera.plans import standardise


def test_spelling(spark):
    raw = [
        sale(month="2019/7", town="Oakhaven ", storey_range="04 to 06", remaining_lease="85 Years\t03 Months"),
        sale(month=" 2019-07\n", town=" OAKHAVEN", storey_range="04  TO 06", remaining_lease="85 years 03 MONTHS"),
        sale(month="2019-13", town="straße", block=" 　", remaining_lease="N/A"),
        sale(month="19-07", town="٣ é"),
    ]
    found = {(r.month, r.town, r.block, r.storey_range, r.remaining_lease) for r in standardise.standardise_sales(sales_table(spark, raw)).collect()}
    assert found == {
        ("2019-07", "OAKHAVEN", "1", "04 TO 06", "85 years 03 months"),
        (None, "STRASSE", None, "04 TO 06", "n/a"),
        (None, "٣ É", "1", "04 TO 06", "69 years"),
    }


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_matches_sql_and_changes_nothing_the_second_time(spark, data_root, scratch, tables):
    once = standardise.sales_standardise(spark, f"{data_root}/{tables}")
    assert_matches_sql(once, f"{data_root}/{tables}", standardise.SALES_STANDARDISE_SQL)
    twice = standardise.write_standardised(once, f"{scratch}/again")
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_respelled_sales_without_copies_are_not_grouped_in_full(spark):
    rows = sales_table(spark, [sale(block=str(i)) for i in range(50)] + [sale(town=" elmstead")])
    found = standardise.standardise_sales(rows)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "getbit" in plan
    assert found.count() == 50
