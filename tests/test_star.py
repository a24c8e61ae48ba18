"""Dense keys, the star build, its round trip and merging feed sales."""

import datetime as dt
import json
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from sales import sale, sales_table
from tessera.operators.star import DIMENSIONS, build_dimension, build_fact, build_star, round_trip_check, sales_from_star
from tessera.plans import star_feed, star_jobs
from tessera.sources.schemas import RESALE_FEED, RESALE_RAW, SALE_COLUMNS

ROW = ("2020-01", "AMBERVALE", "4 ROOM", "12A", "MEADOW RD", "04 TO 06", 90.0, "IMPROVED", 1990, "69 years", 500000.0)


def _sales(spark):
    rows = [
        ROW,
        ROW,  # exact copy
        ROW[:5] + ("07 TO 09",) + ROW[6:],  # same type and model, another storey
        ROW[:3] + (None,) + ROW[4:],  # null block
        (None,) * 11,  # every column null
        ROW[:1] + ("AMBERVALE ",) + ROW[2:],  # trailing space is another town
        ROW[:6] + (float("nan"),) + ROW[7:],
    ]
    return spark.createDataFrame(rows, RESALE_RAW)


def test_star_laws_on_odd_rows(spark):
    raw = _sales(spark)
    sales = raw.distinct()
    star = build_star(sales, buckets=8)
    fact = star["resale"].collect()
    n = sales.count()
    assert n == 6
    assert sorted(r.transaction_id for r in fact) == list(range(1, n + 1))
    assert all(all(r[c] is not None for c in ("time_id", "location_id", "flat_id", "lease_id")) for r in fact)
    for name, (id_col, cols) in DIMENSIONS.items():
        ids = sorted(r[0] for r in star[name].select(id_col).collect())
        assert ids == list(range(1, len(ids) + 1)), name
    check = round_trip_check(sales, star).first()
    assert check.ok and check.matched == n and check.missing == 0 and check.extra == 0


def test_written_star_round_trips_text_exactly(spark, scratch):
    raw = _sales(spark).unionByName(
        spark.createDataFrame([ROW[:4] + (street,) + ROW[5:] for street in ("", 'say "hi", ok', "A\nB", "A\rB", "A\r\nB")], RESALE_RAW)
    )
    counts = star_jobs.write_star(spark, raw, f"{scratch}/star")
    assert counts["resale"] == raw.distinct().count()
    star = star_jobs.read_star(spark, f"{scratch}/star")
    check = round_trip_check(raw.distinct(), star).first()
    assert check.ok, check


def test_sales_are_numbered_month_by_month(spark, scratch):
    raw = sales_table(spark, [sale(month=f"2020-{i % 5 + 1:02d}", block=str(i)) for i in range(300)])
    star_jobs.write_star(spark, raw, f"{scratch}/star")
    fact = star_jobs.read_star(spark, f"{scratch}/star")["resale"]
    months = [r.time_id for r in fact.orderBy("transaction_id").collect()]
    assert months == sorted(months) and len(set(months)) == 5
    assert sorted(r.transaction_id for r in fact.collect()) == list(range(1, 301))


def test_a_merge_keeps_no_texts_once_members_are_known(spark, scratch, monkeypatch):
    stored = {}
    real = star_feed.materialize
    monkeypatch.setattr(star_feed, "materialize", lambda df, name: stored.setdefault(name, real(df, name)))
    star_jobs.write_star(spark, sales_table(spark, [sale()]), scratch)
    feed = [(1, 1, dt.datetime(2024, 1, 1)) + sale(), (2, 1, dt.datetime(2024, 1, 1)) + sale(block="2")]
    star_feed.merge_feed_delivery(spark, scratch, spark.createDataFrame(feed, RESALE_FEED))
    assert star_jobs.read_star(spark, scratch)["resale"].count() == 2
    for name in ("feed-merge-keyed", "feed-merge-present", "feed-merge-appended", "feed-merge-final"):
        assert not {"town", "month", "remaining_lease"} & set(stored[name].columns), name


def _key(row):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in row)


def _by_id(star):
    return {r.transaction_id: _key(r) for r in sales_from_star(star, True).collect()}


def _feed_rows(spark, rows):
    return spark.createDataFrame(rows, RESALE_FEED)


def test_merge_keeps_ids_adds_new_members_and_is_idempotent(spark, scratch):
    raw = _sales(spark)
    star_dir = f"{scratch}/star"
    star_jobs.write_star(spark, raw, star_dir)
    before = _by_id(star_jobs.read_star(spark, star_dir))
    t0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    new_sale = ("2024-06", "LARKSPUR", "3 ROOM", "9", "IVY CL", "01 TO 03", 70.0, "MODEL A", 2000, "75 years", 400000.0)
    corrected = new_sale[:10] + (410000.0,)
    feed = _feed_rows(spark, [
        (1, 1, t0, *new_sale),
        (1, 2, t0 + dt.timedelta(days=7), *corrected),  # correction: only this version is a sale
        (2, 1, t0, *ROW),  # repeats a history sale under a new record id
    ])
    star_feed.merge_feed_delivery(spark, star_dir, feed)
    merged = star_jobs.read_star(spark, star_dir)
    after = _by_id(merged)
    assert {k: after[k] for k in before} == before
    assert sorted(after) == list(range(1, len(before) + 2))
    added = [v for k, v in after.items() if k not in before]
    assert [a[1:] for a in added] == [corrected]
    for name, (id_col, _) in DIMENSIONS.items():
        ids = sorted(r[0] for r in merged[name].select(id_col).collect())
        assert ids == list(range(1, len(ids) + 1)), name
    star_feed.merge_feed_delivery(spark, star_dir, feed)
    again = _by_id(star_jobs.read_star(spark, star_dir))
    assert again == after


def test_star_build_job_at_scale(spark, sf001):
    fact = star_jobs.resale_star_build(spark, sf001)
    ids = fact.agg(F.min("transaction_id"), F.max("transaction_id"), F.count_distinct("transaction_id"), F.count("*")).first()
    distinct_sales = spark.read.parquet(f"{sf001}/resale_raw.parquet").distinct().count()
    assert tuple(ids) == (1, distinct_sales, distinct_sales, distinct_sales)
    assert fact.where(F.col("location_id").isNull() | F.col("flat_id").isNull() | F.col("lease_id").isNull()
                      | F.col("time_id").isNull()).count() == 0
    assert fact.columns == ["transaction_id", "time_id", "location_id", "flat_id", "lease_id", "resale_price"]
    assert SALE_COLUMNS[0] == "month"


def _delivery(spark, rows):
    return spark.createDataFrame(rows, RESALE_FEED)


def test_delivery_by_delivery_merge_replaces_corrected_rows(spark, scratch):
    raw = _sales(spark)
    star_dir = f"{scratch}/star"
    star_jobs.write_star(spark, raw, star_dir)
    t0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    week = dt.timedelta(days=7)
    s_a = ("2024-06", "LARKSPUR", "3 ROOM", "9", "IVY CL", "01 TO 03", 70.0, "MODEL A", 2000, "75 years", 400000.0)
    s_b = s_a[:10] + (410000.0,)
    s_c = s_a[:1] + ("ELMSTEAD",) + s_a[2:]
    deliveries = [
        [(1, 1, t0, *s_a), (2, 1, t0, *ROW), (3, 1, t0, *s_c)],
        [(1, 2, t0 + week, *s_b), (3, 2, t0 + week, *s_c)],  # a correction and a replay
        [(1, 2, t0 + week, *s_b)],  # the same delivery again
    ]
    tids = []
    for rows in deliveries:
        star_feed.merge_feed_delivery(spark, star_dir, _delivery(spark, rows))
        tids.append(_by_id(star_jobs.read_star(spark, star_dir)))
    history = raw.distinct().count()
    after_first, after_second, after_third = tids
    tid_a = next(k for k, v in after_first.items() if v[1:] == s_a)
    assert after_second[tid_a][1:] == s_b  # the correction took over the row of its old version
    assert after_third == after_second
    assert sorted(after_second) == list(range(1, history + 3))
    expected = {_key(r) for r in raw.distinct().collect()} | {s_b, s_c}
    assert {v[1:] for v in after_second.values()} == expected


def test_ids_of_removed_rows_go_to_the_next_new_sales(spark, scratch):
    """Also if a merge stops after writing the fact and is run again."""
    star_dir = f"{scratch}/star"
    raw = _sales(spark)
    star_jobs.write_star(spark, raw, star_dir)
    history = raw.distinct().count()
    t0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    week = dt.timedelta(days=7)
    base = ("2024-06", "LARKSPUR", "3 ROOM", "9", "IVY CL", "01 TO 03", 70.0, "MODEL A", 2000, "75 years")
    first, second, third, fourth = (base + (400000.0 + 1000 * i,) for i in range(4))
    star_feed.merge_feed_delivery(spark, star_dir, _delivery(spark, [(1, 1, t0, *first), (2, 1, t0, *second)]))
    gone = next(k for k, v in _by_id(star_jobs.read_star(spark, star_dir)).items() if v[1:] == first)
    star_feed.merge_feed_delivery(spark, star_dir, _delivery(spark, [(1, 2, t0 + week, *second)]))
    assert gone not in _by_id(star_jobs.read_star(spark, star_dir))

    state = ("records", "free_ids", "fact_top")
    for name in state:
        shutil.copytree(f"{star_dir}/{name}", f"{scratch}/before/{name}")
    delivery = _delivery(spark, [(3, 3, t0 + 2 * week, *third)])
    star_feed.merge_feed_delivery(spark, star_dir, delivery)
    after = _by_id(star_jobs.read_star(spark, star_dir))
    assert after[gone][1:] == third
    for name in state:
        shutil.rmtree(f"{star_dir}/{name}")
        shutil.copytree(f"{scratch}/before/{name}", f"{star_dir}/{name}")
    star_feed.merge_feed_delivery(spark, star_dir, delivery)
    assert _by_id(star_jobs.read_star(spark, star_dir)) == after
    star_feed.merge_feed_delivery(spark, star_dir, _delivery(spark, [(4, 4, t0 + 3 * week, *fourth)]))
    rows = star_jobs.read_star(spark, star_dir)["resale"].select("transaction_id").collect()
    assert sorted(r[0] for r in rows) == list(range(1, history + 4))


def test_correction_that_empties_a_month_moves_its_sale(spark, scratch):
    star_dir = f"{scratch}/star"
    star_jobs.write_star(spark, _sales(spark), star_dir)
    t0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    sale = ("2024-06", "LARKSPUR", "3 ROOM", "9", "IVY CL", "01 TO 03", 70.0, "MODEL A", 2000, "75 years", 400000.0)
    moved = ("2024-07",) + sale[1:]
    star_feed.merge_feed_delivery(spark, star_dir, _delivery(spark, [(1, 1, t0, *sale)]))
    before = _by_id(star_jobs.read_star(spark, star_dir))
    both = [(1, 1, t0, *sale), (1, 2, t0 + dt.timedelta(days=7), *moved)]  # the feed has grown by a correction
    star_feed.merge_feed_delivery(spark, star_dir, _delivery(spark, both))
    after = _by_id(star_jobs.read_star(spark, star_dir))
    changed = {k for k in before if before[k] != after[k]}
    assert before.keys() == after.keys() and [after[k][1:] for k in changed] == [moved]


def test_star_merge_stream_survives_restart(spark, scratch):
    raw = _sales(spark)
    star_dir, landing, ck = f"{scratch}/star", f"{scratch}/landing", f"{scratch}/ck"
    star_jobs.write_star(spark, raw, star_dir)
    t0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    s_a = ("2024-06", "LARKSPUR", "3 ROOM", "9", "IVY CL", "01 TO 03", 70.0, "MODEL A", 2000, "75 years", 400000.0)
    s_b = s_a[:10] + (410000.0,)
    _delivery(spark, [(1, 1, t0, *s_a)]).write.parquet(f"{landing}/week=1")
    star_feed.start_star_merge_stream(spark, landing, star_dir, ck, max_files_per_trigger=1).awaitTermination()
    _delivery(spark, [(1, 2, t0 + dt.timedelta(days=7), *s_b)]).write.parquet(f"{landing}/week=2")
    star_feed.start_star_merge_stream(spark, landing, star_dir, ck, max_files_per_trigger=1).awaitTermination()
    star_feed.start_star_merge_stream(spark, landing, star_dir, ck, max_files_per_trigger=1).awaitTermination()
    final = _by_id(star_jobs.read_star(spark, star_dir))
    assert {v[1:] for v in final.values()} == {_key(r) for r in raw.distinct().collect()} | {s_b}
    assert sorted(final) == list(range(1, len(final) + 1))


def test_report_suite_over_the_star_matches_the_direct_reports(spark, sf0001):
    from tessera.plans import market

    suite = {}
    for r in star_jobs.market_report_suite(spark, sf0001).collect():
        suite.setdefault(r.report, []).append(json.loads(r.result))
    assert len(suite) == 21
    for name in ("priciest_towns", "top_sales_per_year", "modal_type_by_town", "monthly_revenue_growth",
                 "town_market_share", "storey_premium", "price_outliers", "area_extent"):
        assert len(suite[name]) == getattr(market, name)(spark, sf0001).count(), name
    assert suite["priciest_towns"] == [r.asDict() for r in market.priciest_towns(spark, sf0001).collect()]


def test_fact_ids_are_dense_and_lead_back_to_the_sales(spark):
    rows = [sale(block=str(i % 7), resale_price=float(i), town=None if i % 5 == 0 else "ELMSTEAD") for i in range(60)]
    sales = sales_table(spark, rows)
    dims = {name: build_dimension(sales, name) for name in DIMENSIONS}
    for sizes in (None, {name: df.count() for name, df in dims.items()}):
        fact = build_fact(sales, dims, sizes=sizes)
        assert sorted(r.transaction_id for r in fact.collect()) == list(range(1, 61))
        assert sales_from_star({"resale": fact, **dims}).exceptAll(sales).isEmpty()


def test_a_right_star_is_checked_without_grouping_whole_sales(spark):
    sales = sales_table(spark, [sale(block=str(i)) for i in range(50)])
    check = round_trip_check(sales, build_star(sales))
    assert "LocalRelation <empty>" in check._jdf.queryExecution().optimizedPlan().toString()
    assert check.first().asDict() == {"distinct_sales": 50, "fact_rows": 50, "matched": 50, "missing": 0, "extra": 0, "ok": True}


def test_wrong_stars_are_told_sale_by_sale(spark):
    rows = [sale(block=str(i), resale_price=-0.0) for i in range(40)] + [sale(town=None, flat_type="X"), sale(floor_area_sqm=float("nan"))]
    sales = sales_table(spark, rows)
    swapped = sales_table(spark, [*rows[:40], sale(town="X", flat_type=None), rows[41]])
    check = round_trip_check(sales, build_star(swapped)).first()
    assert (check.distinct_sales, check.matched, check.missing, check.extra, check.ok) == (42, 41, 1, 1, False)
    star = build_star(sales)
    doubled = star | {"resale": star["resale"].where("transaction_id > 2").unionAll(star["resale"].where("transaction_id IN (3, 4)"))}
    check = round_trip_check(sales, doubled).first()
    assert (check.fact_rows, check.matched, check.missing, check.ok) == (42, 40, 2, False)


def test_the_written_fact_is_compressed(spark, scratch):
    star_jobs.write_star(spark, sales_table(spark, [sale(), sale(month="2021-02")]), scratch)
    names = [path.name for path in Path(scratch, "resale").glob("time_id=*/part-*")]
    assert len(names) == 2 and all(name.endswith(".csv.gz") for name in names)
    assert star_jobs.read_star(spark, scratch)["resale"].count() == 2
