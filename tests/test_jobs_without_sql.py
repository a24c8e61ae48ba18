"""Jobs whose ids or quantiles are left open, checked against brute force and their laws."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.plans import features, market, pricing, star_feed, star_jobs
from tessera.streaming import feed

from oracle import assert_matches_sql, duckdb_result

DIM_SQL = {
    "dim_location": ("location_id", "SELECT DISTINCT town, street_name, block FROM resale_raw"),
    "dim_flat": ("flat_id", "SELECT DISTINCT flat_type, flat_model, storey_range, floor_area_sqm FROM resale_raw"),
    "dim_lease": ("lease_id", "SELECT DISTINCT lease_commence_date, remaining_lease FROM resale_raw"),
    "dim_time": ("time_id", "SELECT DISTINCT month FROM resale_raw"),
}


@pytest.mark.parametrize("name", sorted(DIM_SQL))
def test_dimensions_hold_each_member_once_with_dense_ids(spark, sf001, name):
    id_col, sql = DIM_SQL[name]
    dim = getattr(star_jobs, name)(spark, sf001)
    ids = sorted(r[0] for r in dim.select(id_col).collect())
    assert ids == list(range(1, len(ids) + 1))
    members = dim.drop(id_col, "year", "month_num", "quarter")
    assert_matches_sql(members, sf001, sql)


def test_time_dimension_attributes(spark, sf0001):
    rows = {r.month: r for r in star_jobs.dim_time(spark, sf0001).collect()}
    assert (rows["2024-06"].year, rows["2024-06"].month_num, rows["2024-06"].quarter) == (2024, 6, 2)


def test_transaction_ids_are_stable_across_runs(spark, sf001):
    a = features.transaction_ids(spark, sf001)
    b = features.transaction_ids(spark, sf001).repartition(5)
    assert a.exceptAll(b).count() == 0


def test_merged_fact_holds_history_and_current_feed_sales(spark, sf001):
    fact = star_feed.resale_star_incremental_merge(spark, sf001)
    _, rows = duckdb_result(sf001, """
        WITH latest AS (
          SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY received_at DESC) rn
                                     FROM resale_feed) WHERE rn = 1)
        SELECT COUNT(*) FROM (
          SELECT * FROM resale_raw UNION
          SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
                 lease_commence_date, remaining_lease, resale_price FROM latest)""")
    stats = fact.agg(F.count("*"), F.count_distinct("transaction_id"), F.max("transaction_id")).first()
    assert tuple(stats) == (rows[0][0],) * 3


def test_splits_partition_the_clean_table(spark, sf001):
    prep = pricing.sale_feature_prep(spark, sf001)
    assert_matches_sql(prep.drop("split"), sf001, features.CLEAN_FEATURES_SQL, rel=1e-12)
    share = prep.where("split = 'train'").count() / prep.count()
    assert abs(share - 0.8) <= 0.02


def _rank_ok(values, q, p, n):
    lo = sum(1 for v in values if v < q)
    hi = sum(1 for v in values if v <= q)
    target = max(1, math.ceil(p * n))
    return q in values and lo - 0.001 * n <= target <= hi + 0.001 * n


def test_town_quartiles_are_observed_values_of_near_rank(spark, sf001):
    out = {r.town: r for r in market.town_price_quartiles_approx(spark, sf001).collect()}
    prices = {}
    sales = {}
    for r in spark.read.parquet(f"{sf001}/resale_raw.parquet").distinct().collect():
        sales[r.town] = sales.get(r.town, 0) + 1
        if r.resale_price is not None:
            prices.setdefault(r.town, []).append(r.resale_price)
    assert set(out) == set(sales)
    for town, row in out.items():
        assert row.sales == sales[town]
        vals = sorted(prices.get(town, []))
        if not vals:
            assert row.p25 is None and row.p50 is None and row.p75 is None
            continue
        for p, q in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _rank_ok(vals, q, p, len(vals)), (town, p, q)


def test_clean_feature_summary_ranks(spark, sf001):
    summary = {r.column_name: r for r in features.clean_feature_summary(spark, sf001).collect()}
    clean = features.clean_features(spark, sf001).collect()
    for col in features.DERIVED_FEATURES:
        vals = sorted(float(r[col]) for r in clean if r[col] is not None)
        row = summary[col]
        assert row["min"] == vals[0] and row["max"] == vals[-1]
        for p, q in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _rank_ok(vals, q, p, len(vals)), (col, p, q)


def test_price_outliers_match_brute_force(spark, sf001):
    got = market.price_outliers(spark, sf001)
    ids = features.transaction_ids(spark, sf001)
    joined = got.join(ids.select("transaction_id", "town", "flat_type", "resale_price"),
                      ["transaction_id", "town", "flat_type", "resale_price"])
    assert joined.count() == got.count()
    assert_matches_sql(got.drop("transaction_id"), sf001, """
        WITH s AS (SELECT DISTINCT * FROM resale_raw),
        g AS (SELECT town, flat_type, AVG(resale_price) m, STDDEV_SAMP(resale_price) sd FROM s
              WHERE town IS NOT NULL AND flat_type IS NOT NULL GROUP BY 1, 2)
        SELECT s.town, s.flat_type, s.resale_price,
               CAST(ROUND(CAST(CAST(m AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS mean_price,
               CAST(ROUND(CAST(CAST(sd AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS std_price,
               CAST(ROUND(CAST(CAST((s.resale_price - m) / sd AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS z_score
        FROM s JOIN g ON s.town = g.town AND s.flat_type = g.flat_type
        WHERE sd > 0 AND s.resale_price > m + 2.5 * sd""", rel=1e-6)


def test_batch_scoring_covers_every_input_row(spark, sf0001):
    scored = pricing.model_batch_scoring(spark, sf0001)
    rows = pricing.training_rows_load(spark, sf0001)
    assert scored.drop("prediction").exceptAll(rows).count() == 0 and rows.exceptAll(scored.drop("prediction")).count() == 0
    assert scored.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    stats = scored.select(
        (1 - F.sum((F.col("resale_price") - F.col("prediction")) ** 2)
         / (F.var_pop("resale_price") * F.count("*"))).alias("r2")).first()
    assert stats.r2 >= 0.6


def test_model_comparison_shares_one_test_split(spark, sf0001):
    rows = {r.model: r for r in pricing.model_comparison(spark, sf0001).collect()}
    assert set(rows) == {"Linear Regression", "Random Forest", "Gradient-Boosted Tree"}
    assert len({r["count"] for r in rows.values()}) == 1
    for r in rows.values():
        assert math.isclose(r.mse, r.rmse ** 2) and r.r2 >= 0.6


def test_feed_stream_job_matches_latest_versions(spark, sf0001):
    assert_matches_sql(feed.resale_feed_stream_ingest(spark, sf0001), sf0001, feed.RESALE_FEED_STREAM_INGEST_SQL)


def test_stream_merge_job_holds_the_same_sales_as_the_one_shot_merge(spark, sf0001):
    streamed = star_feed.resale_star_stream_merge(spark, sf0001)
    one_shot = star_feed.resale_star_incremental_merge(spark, sf0001)
    assert streamed.count() == one_shot.count()
    ids = sorted(r[0] for r in streamed.select("transaction_id").collect())
    assert ids == list(range(1, len(ids) + 1))
