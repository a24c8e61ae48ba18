"""Feature encoding, metrics and price models, checked by laws and held-out accuracy."""

import datetime as dt
import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tessera.plans import pricing
from tessera.sources.tables import read_table


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("a", 1.0)], "town string, resale_price double")
    with pytest.raises(ValueError) as err:
        pricing.training_rows(df)
    assert "flat_type" in str(err.value) and "storey_avg" in str(err.value)


def test_splits_are_read_by_column_name(spark, scratch):
    columns = list(reversed(pricing.CLEAN_COLUMNS))
    row = {c: "7" for c in columns} | {"town": "ELMSTEAD"}
    for name, header in (("whole", columns), ("partial", [c for c in columns if c not in ("storey_avg", "flat_type")])):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(",".join(header) + "\n" + ",".join(row[c] for c in header) + "\n")
    read = pricing.training_rows(pricing.read_split(spark, f"{scratch}/whole.csv")).first()
    assert read.town == "ELMSTEAD" and read.resale_price == 7.0
    with pytest.raises(ValueError, match="flat_type.*storey_avg"):
        pricing.training_rows(pricing.read_split(spark, f"{scratch}/partial.csv"))


def test_an_empty_split_can_be_read(spark, scratch, sf0001):
    raw = read_table(spark, sf0001, "resale_raw").limit(50)
    prepared = pricing.prepare_splits(spark, raw, scratch, train_fraction=1.0, run_checks=False)
    assert pricing.read_split(spark, prepared.test_path).columns == pricing.CLEAN_COLUMNS
    assert pricing.read_split(spark, prepared.test_path).isEmpty() and not pricing.read_split(spark, prepared.train_path).isEmpty()


def test_encoding_widths_and_unseen_values(spark):
    train = spark.createDataFrame([(c, c, c) for c in ["a", "a", "c", "b"]], "town string, flat_type string, flat_model string")
    test = spark.createDataFrame([(c, c, c) for c in ["a", "c", "z", None]], "town string, flat_type string, flat_model string")
    stages = pricing.feature_stages("training")[:2]
    model = Pipeline(stages=stages).fit(train)
    rows = model.transform(test).select("town_index", vector_to_array("town_onehot").alias("v")).collect()
    assert [r.town_index for r in rows] == [0.0, 2.0, 3.0, 3.0]
    assert {len(r.v) for r in rows} == {4}
    prep = Pipeline(stages=pricing.feature_stages("preparation")[:2]).fit(train)
    rows = prep.transform(test).select(vector_to_array("town_onehot").alias("v")).collect()
    assert [list(r.v) for r in rows] == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]


def test_category_table_agrees_with_the_indexer(spark, sf0001):
    rows = pricing.training_rows_load(spark, sf0001)
    table = pricing.category_table(rows)
    model = Pipeline(stages=pricing.feature_stages("training")[:1]).fit(rows)
    labels = model.stages[0].labelsArray
    for col, lab in zip(pricing.CATEGORICAL, labels):
        got = [r.category for r in table.where(F.col("column_name") == col).orderBy("category_index").collect()]
        assert got == list(lab) + [None]


def test_feature_vectors_have_fixed_width(spark, sf0001):
    fv = pricing.feature_vectors(spark, sf0001)
    k = {c: fv.select(c).distinct().count() for c in pricing.CATEGORICAL}
    widths = {r[0] for r in fv.select(F.size("features")).distinct().collect()}
    assert widths == {7 + sum(v + 1 for v in k.values())}


def test_scaled_features_have_zero_mean_and_unit_sd(spark, sf0001):
    sf = pricing.scaled_features(spark, sf0001)
    width = sf.select(F.size("features")).first()[0]
    stats = sf.select(
        *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_samp(F.col("features")[i]).alias(f"s{i}") for i in range(width)],
    ).first()
    for i in range(width):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert math.isclose(stats[f"s{i}"], 1.0, abs_tol=1e-9) or abs(stats[f"s{i}"]) < 1e-12


def test_split_is_balanced_and_independent_of_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "resale_raw")
    a = pricing.clean_with_split(raw.repartition(3))
    b = pricing.clean_with_split(raw.repartition(13))
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    share = counts["train"] / (counts["train"] + counts["test"])
    assert abs(share - 0.8) <= 0.02
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory, data_root):
    out = str(tmp_path_factory.mktemp("prep"))
    raw = read_table(spark, f"{data_root}/sf0.001", "resale_raw")
    return pricing.prepare_splits(spark, raw, out, features_dir=str(tmp_path_factory.mktemp("features")))


@pytest.mark.parametrize("key", ["forest", "boosted"])
def test_tree_models_beat_the_mean(spark, prepared, tmp_path, key):
    res = pricing.run_training(spark, pricing.MODELS[key], prepared.train_path, prepared.test_path,
                               str(tmp_path / "models"), None, log_metrics=False)
    assert res["metrics"]["r2"] >= 0.6


def test_preparation_runs_its_checks_and_saves_vectors(spark, prepared):
    assert prepared.checks["duplicates_before"][0]["total_rows"] >= prepared.checks["duplicates_before"][0]["distinct_rows"]
    assert [r["column_name"] for r in prepared.checks["ranges_after"]] == ["remaining_lease_months", "flat_age", "storey_avg"]
    assert len(prepared.checks["five_numbers_before"]) == 3
    vectors = spark.read.parquet(prepared.vectors_path)
    both = pricing.read_both_splits(spark, prepared)
    assert vectors.drop("features").exceptAll(both).isEmpty() and vectors.count() == both.count()
    again = pricing.score(prepared.feature_model_path, both).select("features").distinct()
    assert again.exceptAll(vectors.select("features").distinct()).isEmpty()


def test_forest_rows_remember_their_nodes_with_equal_trees(spark, prepared):
    rows = pricing.training_rows(pricing.read_split(spark, prepared.train_path)).limit(500).coalesce(1)
    encoded = Pipeline(stages=pricing.feature_stages("training", False)).fit(rows).transform(rows).cache()
    forest = pricing.forest_regressor().setNumTrees(5)
    assert forest.getCacheNodeIds()
    assert forest.fit(encoded).toDebugString.split("\n")[1:] == forest.copy().setCacheNodeIds(False).fit(encoded).toDebugString.split("\n")[1:]


def test_models_fitted_on_stored_vectors_predict_alike(spark, prepared):
    rows = pricing.training_rows(pricing.read_split(spark, prepared.train_path))
    plain = pricing.training_pipeline(pricing.linear_regressor(), True).fit(rows)
    stored = pricing.fit_price_model(pricing.linear_regressor(), rows, True)
    both = stored.transform(plain.transform(rows).select(*pricing.REQUIRED_COLUMNS, F.col("prediction").alias("plain")))
    assert both.where(F.abs(F.col("prediction") - F.col("plain")) > 0.01).isEmpty()


def test_rows_are_spread_over_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    spread = pricing.evenly_spread(spark.range(1000 * cores).coalesce(1))
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == cores and max(sizes) - min(sizes) <= 1


def test_batch_scoring_cleans_the_sales_once(spark, sf0001, monkeypatch):
    expected = pricing.training_rows_load(spark, sf0001)
    monkeypatch.setattr(pricing, "clean_table", None)
    scored = pricing.model_batch_scoring(spark, sf0001)
    rows = scored.drop("prediction")
    assert rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()
    assert scored.where("prediction IS NULL OR isnan(prediction)").isEmpty()


def test_splits_are_written_compressed(spark, prepared):
    files = [f for path in (prepared.train_path, prepared.test_path) for f in spark.read.text(path).inputFiles()]
    assert files and all(f.endswith(".csv.gz") for f in files)


def test_preparation_parses_each_written_split_once(spark, sf0001, scratch, monkeypatch):
    parsed = []
    real = pricing.read_split
    monkeypatch.setattr(pricing, "read_split", lambda spark, path: parsed.append(path) or real(spark, path))
    prepared = pricing.prepare_splits(
        spark, read_table(spark, sf0001, "resale_raw"), f"{scratch}/data", features_dir=f"{scratch}/features"
    )
    assert sorted(parsed) == [prepared.test_path, prepared.train_path]
