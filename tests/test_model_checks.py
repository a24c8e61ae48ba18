"""Tuning, drift and split vectors of the price models."""

import datetime as dt
import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from sales import feed_table, sale, sales_table

from tessera.plans import model_drift, pricing
from tessera.sources.tables import read_table


def test_monthly_errors(spark):
    rows = [(2024.0, 7.0, 100.0, 110.0), (2024.0, 7.0, 200.0, 180.0), (2024.0, 8.0, 0.0, 5.0)]
    predictions = spark.createDataFrame(rows, "transaction_year double, transaction_month double, resale_price double, prediction double")
    july, august = model_drift.error_by_month(predictions).collect()
    assert july.asDict() == pytest.approx(
        {"transaction_year": 2024, "transaction_month": 7, "sales": 2, "rmse": math.sqrt(250), "mae": 15.0, "mape": 10.0, "bias": -5.0}
    )
    assert (august.sales, august.mape, august.bias) == (1, None, 5.0)


def test_known_sales_are_left_out(spark):
    at = dt.datetime(2024, 7, 1)
    history = sales_table(spark, [sale(), sale(), sale(town=None)])
    feed = feed_table(spark, [(1, 1, at, *sale()), (2, 1, at, *sale(town=None)), (3, 1, at, *sale(block=None)), (4, 1, at, *sale(town="X"))])
    assert {r.record_id for r in model_drift.unseen_sales(feed, history).collect()} == {3, 4}


def test_split_vectors_know_the_train_rows_only(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "resale_raw")
    prepared = pricing.prepare_splits(spark, raw, f"{scratch}/data", features_dir=f"{scratch}/features", run_checks=False)
    rows = pricing.read_both_splits(spark, prepared)
    vectors = pricing.saved_vectors(prepared.feature_model_path, rows).select(*pricing.CLEAN_COLUMNS, "split", "features")
    written = spark.read.parquet(prepared.vectors_path).na.drop(subset=pricing.CATEGORICAL + pricing.PREPARATION_NUMERIC)
    written = written.withColumn("features", vector_to_array("features")).select(*vectors.columns)
    assert vectors.exceptAll(written).isEmpty() and written.exceptAll(vectors).isEmpty()

    parts = vectors.select("split", F.posexplode("features")).groupBy("split", "pos")
    stats = parts.agg(F.count("*").alias("n"), F.avg("col").alias("mean"), F.stddev_samp("col").alias("std")).collect()
    assert len({r.n for r in stats if r.split == "test"}) == 1
    for r in stats:
        if r.split == "train":
            assert abs(r.mean) < 1e-9 and min(abs(r.std), abs(r.std - 1)) < 1e-9
    unseen = rows.limit(1).withColumn("town", F.lit("NOWHERE"))
    towns = rows.where("split = 'train'").na.drop(subset=pricing.CATEGORICAL + pricing.PREPARATION_NUMERIC).select("town").distinct().count()
    shifted = pricing.saved_vectors(prepared.feature_model_path, unseen).first().features[:towns]
    assert all(value < 0 for value in shifted)  # every town's slot is 0, below its mean
