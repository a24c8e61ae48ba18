"""Report tables follow the merged star, and the star's preview shows it."""

import datetime as dt

from sales import feed_table, sale, sales_table

from tessera.plans.report_refresh import REPORT_COLUMNS, one_report_table, refresh_reports
from tessera.plans.star_feed import merge_feed_delivery
from tessera.plans.star_jobs import preview_star, read_star, write_star


def town_rows(reports):
    return {(r.town, r.transaction_count) for r in reports["town_liquidity"].collect()}


def test_reports_follow_the_current_versions(spark, scratch):
    star, tables = f"{scratch}/star", f"{scratch}/reports"
    write_star(spark, sales_table(spark, [sale(), sale(), sale(town="OAKHAVEN")]), star)
    assert town_rows(refresh_reports(spark, star, tables)) == {("ELMSTEAD", 1), ("OAKHAVEN", 1)}

    def deliver(day, **changes):
        merge_feed_delivery(spark, star, feed_table(spark, [(7, day, dt.datetime(2024, 7, day), *sale(**changes))]))

    deliver(1, town="ASHBY", floor_area_sqm=250.0)
    deliver(2, town="BRAE", floor_area_sqm=90.0)
    reports = refresh_reports(spark, star, tables)
    assert town_rows(reports) == {("ELMSTEAD", 1), ("OAKHAVEN", 1), ("BRAE", 1)}
    assert reports["large_flat_count"].first().total_flats == 0
    assert town_rows({"town_liquidity": spark.read.parquet(f"{tables}/town_liquidity")}) == town_rows(reports)

    together = one_report_table(reports)
    assert together.columns == ["report", *REPORT_COLUMNS]
    (extent,) = together.where("report = 'area_extent'").collect()
    assert {k: v for k, v in extent.asDict().items() if v is not None} == {"report": "area_extent", "min_area": 70.0, "max_area": 90.0}


def test_preview_shows_all_members_and_the_first_sales(spark, scratch):
    rows = [sale(block=str(i), resale_price=float(i)) for i in range(60)] + [sale(town=None)]
    write_star(spark, sales_table(spark, rows), scratch)
    shown = preview_star(read_star(spark, scratch)).collect()
    facts = [r for r in shown if r.table_name == "resale"]
    assert sorted(r.transaction_id for r in facts) == list(range(1, 51))
    places = {r.location_id: r for r in shown if r.table_name == "location"}
    assert sorted(places) == list(range(1, 62)) and sum(r.town is None for r in places.values()) == 1
    assert all(r.location_id in places and r.town is None and r.month is None for r in facts)
    (time,) = [r for r in shown if r.table_name == "time"]
    assert (time.time_id, time.month, time.year, time.month_num, time.quarter, time.resale_price) == (1, "2020-01", 2020, 1, 1, None)
