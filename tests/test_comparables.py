"""Price estimates from comparable sales equal a comparison of every pair."""

import random

from oracle import assert_matches_sql
from sales import sale, sales_table
from pyspark.sql import functions as F

from tessera.plans import comparables


def new_sales(spark, rows):
    return sales_table(spark, rows).withColumn("record_id", F.monotonically_increasing_id())


def month_no(text):
    return int(text[:4]) * 12 + int(text[5:])


def test_estimates_equal_a_loop_over_all_pairs(spark):
    draw = random.Random(5)

    def one():
        return sale(
            town=draw.choice(["A", "A", "A", "B"]),
            flat_type=draw.choice(["3 ROOM", "4 ROOM"]),
            month=f"20{draw.choice([19, 20, 21])}-{draw.randint(1, 12):02d}",
            floor_area_sqm=draw.choice([60, 65, 65.05, 66, 70.04, 70.06, 71, 76.5]) + 0.0,
            resale_price=float(draw.randint(0, 40) * 10000),
        )

    earlier, later = [one() for _ in range(400)], [one() for _ in range(60)]
    found = {
        (r.resale_price, r.comparables, r.estimated_price)
        for r in comparables.estimate_from_comparables(
            new_sales(spark, later), sales_table(spark, earlier + earlier[:50])
        ).collect()
    }
    expected = set()
    for n in later:
        ratios = [
            e[10] / e[6]
            for e in set(earlier)
            if e[1:3] == n[1:3] and 1 <= month_no(n[0]) - month_no(e[0]) <= 12 and round(abs(e[6] - n[6]), 1) <= 5 and e[10] > 0
        ]
        expected.add((n[10], len(ratios), round(sum(ratios) / len(ratios) * n[6], 2) if ratios else None))
    assert found == expected


def test_rows_that_cannot_be_compared(spark):
    earlier = [
        sale(month="2019-12"),
        sale(month="2019-12", floor_area_sqm=float("nan")),
        sale(month="2019-12", resale_price=float("nan")),
        sale(month="2019-12", floor_area_sqm=-70.0),
        sale(month="2019-12", town=None),
        sale(month="2020-01"),
        sale(month="Dec 2019"),
    ]
    later = [sale(), sale(town=None), sale(floor_area_sqm=float("nan")), sale(floor_area_sqm=None), sale(month=None)]
    rows = comparables.estimate_from_comparables(new_sales(spark, later), sales_table(spark, earlier)).collect()
    assert sorted(r.comparables for r in rows) == [0, 0, 0, 0, 1]
    (one,) = [r for r in rows if r.comparables]
    assert (one.estimated_price, one.deviation_pct) == (350000.0, 0.0)
    assert all(r.estimated_price is None and r.deviation_pct is None for r in rows if not r.comparables)


def test_odd_tables_match_sql(spark, data_root):
    odd = f"{data_root}/odd"
    assert_matches_sql(comparables.comparable_sales_estimate(spark, odd), odd, comparables.COMPARABLE_SALES_ESTIMATE_SQL)
