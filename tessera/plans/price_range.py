"""Price estimates with a range that holds the true price nine times in ten."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.pricing import (
    CATEGORICAL,
    LABEL,
    REQUIRED_COLUMNS,
    SPLIT_SEED,
    TRAINING_NUMERIC,
    fit_price_model,
    linear_regressor,
    prepare_splits,
    read_split,
    score,
    training_rows,
)
from tessera.session import fresh_dir, materialize
from tessera.sources.tables import read_table

COVERAGE = 0.9
FOLDS = 3
BANDS = 10


def held_out_errors(train: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``prediction`` and ``error`` (price less prediction) of every train row, by a model that hasn't seen it.

    Flats alike in all model inputs fall into one fold, so none is predicted from its own copy.
    """
    fold = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), F.lit("range"), *CATEGORICAL, *TRAINING_NUMERIC), F.lit(folds))
    parted = materialize(train.withColumn("fold", fold), "range-rows")
    predicted = None
    for i in range(folds):
        fitting, held_out = parted.where(F.col("fold") != i), parted.where(F.col("fold") == i)
        if fitting.isEmpty():
            continue
        part = fit_price_model(linear_regressor(), fitting, scale_features=True).transform(held_out)
        part = part.select("prediction", (F.col(LABEL) - F.col("prediction")).alias("error"))
        predicted = part if predicted is None else predicted.unionByName(part)
    if predicted is None:
        raise ValueError("too few complete train rows to learn a price range from")
    return materialize(predicted, "range-errors")


def range_stages(errors: DataFrame, coverage: float = COVERAGE, bands: int = BANDS) -> list:
    """Stages that add ``price_low`` and ``price_high`` to predictions.

    Dear flats are predicted with larger errors than cheap ones, so the range is
    taken from the errors of flats with predictions of the same band. Bands hold
    about equally many flats. A range always includes the prediction itself.
    """
    cuts = sorted(set(errors.approxQuantile("prediction", [i / bands for i in range(1, bands)], 0.001)))
    banding = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="prediction", outputCol="price_band")
    tail = (1 - coverage) / 2
    limits = banding.transform(errors).groupBy("price_band").agg(F.percentile_approx("error", [tail, 1 - tail], 10_000).alias("limits"))
    # At most one row a band. A band without flats takes the widest range.
    found = {int(row.price_band): row.limits for row in limits.collect()}
    widest = [min(low for low, _ in found.values()), max(high for _, high in found.values())]
    lows, highs = zip(*[found.get(band, widest) for band in range(len(cuts) + 1)])

    def limit(values: tuple[float, ...]) -> str:
        return f"prediction + element_at(array({', '.join(f'{v!r}D' for v in values)}), int(price_band) + 1)"

    ranges = f"SELECT *, {limit([min(v, 0.0) for v in lows])} AS price_low, {limit([max(v, 0.0) for v in highs])} AS price_high FROM __THIS__"
    return [banding, SQLTransformer(statement=ranges)]


def fit_price_range(train: DataFrame) -> PipelineModel:
    """Encoders, the ridge price model and its ranges, learned from model input rows and saved as one."""
    stages = range_stages(held_out_errors(train))
    model = fit_price_model(linear_regressor(), train, scale_features=True)
    return PipelineModel([*model.stages, *stages])


def price_estimate_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn prices and ranges from the train split, save them, and estimate all sales with the saved model."""
    work = fresh_dir(spark, "price-range")
    prepared = prepare_splits(spark, read_table(spark, tables_dir, "resale_raw"), f"{work}/data", run_checks=False)
    train = materialize(training_rows(read_split(spark, prepared.train_path)), "range-train")
    test = training_rows(read_split(spark, prepared.test_path))
    fit_price_range(train).write().overwrite().save(f"{work}/model")
    rows = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return score(f"{work}/model", rows).select(*REQUIRED_COLUMNS, "split", "prediction", "price_low", "price_high")
