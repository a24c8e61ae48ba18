"""The history of feed records holds every version, however deliveries arrive."""

import datetime as dt

import pytest
from oracle import assert_matches_sql
from sales import feed_table, sale

from tessera.streaming import record_history as H


def day(n):
    return dt.datetime(2024, 7, n)


def test_versions_do_not_depend_on_the_order_of_deliveries(spark, scratch):
    rows = [(1, 1, day(1), *sale(resale_price=1.0)), (1, 1, day(2), *sale(resale_price=1.0)), (1, 2, day(3), *sale(resale_price=2.0, block=None)),
            (1, 3, day(4), *sale(resale_price=2.0, block=None)), (1, 3, day(5), *sale(resale_price=1.0)), (2, 3, day(5), *sale())]
    expected = {(1, 1, day(1), day(3), 1.0), (1, 2, day(3), day(5), 2.0), (1, 3, day(5), None, 1.0), (2, 1, day(5), None, 350000.0)}
    for part in (rows[3:], rows[:3] + rows[4:5]):  # the later rows come first, and one comes twice
        feed_table(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        H.start_history_stream(spark, f"{scratch}/landing", f"{scratch}/history", f"{scratch}/checkpoint", 1).awaitTermination()
    found = H.read_versions(spark, f"{scratch}/history").collect()
    assert {(r.record_id, r.version, r.valid_from, r.valid_to, r.resale_price) for r in found} == expected and len(found) == 4


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tables):
    assert_matches_sql(H.resale_record_history(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", H.RESALE_RECORD_HISTORY_SQL)
