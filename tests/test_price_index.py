"""The price index equals a dense least-squares fit."""

import math
import random

import numpy as np
import pytest

from tessera.plans.price_index import price_index

SCHEMA = (
    "transaction_year double, transaction_month double, town string, flat_type string, flat_model string, "
    "floor_area_sqm double, storey_avg double, remaining_lease_months double, resale_price double"
)


def made_up_rows(n=120, factor=1.0):
    draw = random.Random(3)
    rows = []
    for i in range(n):
        month, area = 1 + i % 4, 50 + 60 * draw.random()
        price = factor * area**0.8 * (1 + month / 10) * (2000 + 500 * draw.random())
        rows.append((2020.0, float(month), draw.choice("ABC"), draw.choice("xy"), draw.choice("mn "), area,
                     float(draw.randint(1, 12)), float(draw.randint(500, 1100)), price))
    return rows


def dense_index(rows):
    groups = [(i, v) for i in (1, 2, 3, 4) for v in sorted({r[i] for r in rows})]
    x = np.array([[float(r[i] == v) for i, v in groups] + [math.log(r[5]), r[6], r[7]] for r in rows])
    effects = np.linalg.lstsq(x, np.log([r[8] for r in rows]), rcond=None)[0]
    months = [(v, effects[k]) for k, (i, v) in enumerate(groups) if i == 1]
    return {int(v): 100 * math.exp(e - months[0][1]) for v, e in months}


def test_index_equals_a_dense_fit_and_ignores_the_price_level(spark):
    rows = made_up_rows()
    for factor in (1.0, 250.0):
        found = price_index(spark.createDataFrame(made_up_rows(factor=factor), SCHEMA)).collect()
        assert {r.transaction_month: r.sales for r in found} == dict.fromkeys((1, 2, 3, 4), 30)
        assert {r.transaction_month: r.price_index for r in found} == pytest.approx(dense_index(rows), rel=1e-9)


def test_a_month_that_shares_no_category_has_no_index(spark):
    apart = [(2020.0, 9.0, "Z", "z", "z", 60.0 + i, 3.0, 700.0, 1e5 + i) for i in range(5)]
    found = {r.transaction_month: r.price_index for r in price_index(spark.createDataFrame(made_up_rows() + apart, SCHEMA)).collect()}
    assert found[9] is None and found[1] == 100 and found[4] > 100


def test_equal_flats_and_no_flats(spark):
    same = [(2020.0, float(m), "A", "x", "m", 70.0, 5.0, 800.0, 100.0 * m) for m in (1, 2)]
    found = price_index(spark.createDataFrame(same, SCHEMA)).collect()
    assert [r.price_index for r in found] == pytest.approx([100, 200])
    assert price_index(spark.createDataFrame([], SCHEMA)).collect() == []
