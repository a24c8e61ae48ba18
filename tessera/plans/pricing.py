"""Price models: feature pipelines, training, persistence, scoring and comparison.

Two feature presets share one builder:

* training: seven numerics, then one-hot town, flat type and flat model with
  k + 1 slots each (slot k for NULL or unseen values), optionally divided by
  the sample standard deviation (not centred);
* preparation: one-hot categories with k slots (unseen is all zeros), then
  six numerics, centred and scaled to unit sample standard deviation.

Indexers, encoders and scaler are fitted on the training rows only and saved
together with the regressor as one ``PipelineModel``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import math
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.operators import profile as prof
from tessera.operators.dedupe import distinct_stored_rows, stored_duplicate_count
from tessera.plans.evaluation import evaluate_regression
from tessera.plans.features import CLEAN_FEATURES_SQL, DERIVED_FEATURES, clean_table
from tessera.plans.profiling import OUTLIER_CHECK_COLUMNS
from tessera.session import fresh_dir, materialize
from tessera.sources import metrics_log
from tessera.sources.schemas import CLEAN, CLEAN_COLUMNS, SALE_COLUMNS
from tessera.sources.tables import CSV_EXACT_READ, CSV_EXACT_WRITE, read_if_present, read_table

CATEGORICAL = ["town", "flat_type", "flat_model"]
TRAINING_NUMERIC = [
    "floor_area_sqm",
    "lease_commence_date",
    "transaction_year",
    "transaction_month",
    "remaining_lease_months",
    "flat_age",
    "storey_avg",
]
PREPARATION_NUMERIC = [
    "floor_area_sqm",
    "transaction_year",
    "transaction_month",
    "remaining_lease_months",
    "flat_age",
    "storey_avg",
]
LABEL = "resale_price"
REQUIRED_COLUMNS = CATEGORICAL + TRAINING_NUMERIC + [LABEL]

SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
# The splits hold the clean sales once more, as text that shrinks to about a quarter at the fastest level.
SPLIT_WRITE = CSV_EXACT_WRITE | {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

TREES = (RandomForestRegressor, GBTRegressor)
# A forest keeps almost a kilobyte for each of its rows.
ROWS_PER_PART = 500_000


# ---------------------------------------------------------------------------
# Loading and splitting


def training_rows(df: DataFrame) -> DataFrame:
    """Model input rows: required-column check, numeric casts, incomplete rows removed.

    Raises ``ValueError`` naming every missing required column. The eight
    numeric columns become doubles; rows with a NULL or NaN in any required
    column are dropped; equal rows stay repeated.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    typed = df.select(
        *[F.col(c) for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(c) for c in TRAINING_NUMERIC + [LABEL]],
    )
    return typed.na.drop(how="any")


def split_column(cols: list[str], seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> Column:
    """'train' or 'test' from a seeded hash of the row's content.

    Unlike ``randomSplit``, the assignment depends only on the row and the
    seed, never on partitioning or task order, so re-runs and recomputed
    partitions agree.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1 << 53)) / float(1 << 53)
    return F.when(unit < train_fraction, "train").otherwise("test")


def clean_with_split(raw: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """The clean feature table plus ``split``, hashed on the full distinct raw row."""
    sales = distinct_stored_rows(raw.select(*SALE_COLUMNS)).withColumn(
        "split", split_column(SALE_COLUMNS, seed, train_fraction)
    )
    year = P.month_year("month")
    return sales.select(
        "town",
        "flat_type",
        "flat_model",
        "floor_area_sqm",
        "lease_commence_date",
        year.alias("transaction_year"),
        P.month_number("month").alias("transaction_month"),
        P.remaining_lease_months("remaining_lease").alias("remaining_lease_months"),
        P.flat_age(year, F.col("lease_commence_date")).alias("flat_age"),
        P.storey_avg("storey_range").alias("storey_avg"),
        "resale_price",
        "split",
    )


def read_split(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV train or test split, its columns found by name in any order.

    Fields that do not parse as their column's type are NULL; columns that the
    file lacks are absent.
    """
    rows = spark.read.options(**CSV_EXACT_READ).csv(path)
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in CLEAN.fields if f.name in rows.columns])


# ---------------------------------------------------------------------------
# Feature pipelines


def feature_stages(preset: str, scale: bool | None = None, features_col: str = "features") -> list:
    """Stages of the feature pipeline for the 'training' or 'preparation' preset."""
    idx = [f"{c}_index" for c in CATEGORICAL]
    ohe = [f"{c}_onehot" for c in CATEGORICAL]
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    if preset == "training":
        # Slot k of each block holds NULL and unseen values.
        encoder = OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True, handleInvalid="keep")
        inputs = TRAINING_NUMERIC + ohe
        with_mean, with_std = False, bool(scale)
    elif preset == "preparation":
        # k slots; NULL and unseen values encode as all zeros.
        encoder = OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True, handleInvalid="error")
        inputs = ohe + PREPARATION_NUMERIC
        with_mean, with_std = True, True if scale is None else bool(scale)
    else:
        raise ValueError(f"unknown feature preset: {preset}")
    raw_col = "_raw_features" if (with_std or with_mean) else features_col
    stages = [indexer, encoder, VectorAssembler(inputCols=inputs, outputCol=raw_col, handleInvalid="keep")]
    if with_std or with_mean:
        stages.append(StandardScaler(inputCol=raw_col, outputCol=features_col, withMean=with_mean, withStd=with_std))
    return stages


def training_pipeline(regressor, scale_features: bool = False) -> Pipeline:
    """Feature stages of the training preset followed by any regressor."""
    return Pipeline(stages=feature_stages("training", scale_features) + [regressor])


def evenly_spread(rows: DataFrame, count: int | None = None) -> DataFrame:
    """The rows in parts of equal size, as many for each core, so that no core waits for another.

    Trees pass over their rows hundreds of times, and their predictions take long
    too. A part is small enough to stay in memory. ``count`` is the number of
    rows, if known.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    count = rows.count() if count is None else count
    return rows.repartition(cores * max(1, math.ceil(count / (cores * ROWS_PER_PART))))


def fit_on_vectors(regressor, vectors: DataFrame, scaler: list | None = None) -> PipelineModel:
    """An optional scaler and the regressor, fitted on feature vectors that are already stored."""
    if isinstance(regressor, TREES):
        vectors = evenly_spread(vectors)
    return Pipeline(stages=[*(scaler or []), regressor]).fit(vectors)


def fit_price_model(regressor, train: DataFrame, scale_features: bool = False) -> PipelineModel:
    """``training_pipeline`` fitted on ``train``, whose rows are encoded once and not for every pass over them."""
    indexer, encoder, assembler, *scaler = feature_stages("training", scale_features)
    encoders = Pipeline(stages=[indexer, encoder, assembler]).fit(train)
    vectors = materialize(encoders.transform(train).select(LABEL, assembler.getOutputCol()), "train-vectors")
    return PipelineModel([*encoders.stages, *fit_on_vectors(regressor, vectors, scaler).stages])


def linear_regressor() -> LinearRegression:
    """Ridge regression: L2 penalty 0.05, no L1, at most 100 iterations."""
    return LinearRegression(
        featuresCol="features", labelCol=LABEL, maxIter=100, regParam=0.05, elasticNetParam=0.0
    )


def forest_regressor() -> RandomForestRegressor:
    """Random forest: 100 trees, depth at most 10, seed 42.

    Rows remember their node in each tree instead of being led to it from the root for every level.
    """
    return RandomForestRegressor(
        featuresCol="features", labelCol=LABEL, numTrees=100, maxDepth=10, seed=42, cacheNodeIds=True
    )


def boosted_regressor() -> GBTRegressor:
    """Gradient-boosted trees on squared error: 100 rounds, depth 5, step 0.1, seed 42."""
    return GBTRegressor(
        featuresCol="features", labelCol=LABEL, maxIter=100, maxDepth=5, stepSize=0.1, seed=42, lossType="squared"
    )


@dataclass(frozen=True)
class ModelSpec:
    name: str
    subdir: str
    build: Callable[[], object]
    scale_features: bool


MODELS = {
    "linear": ModelSpec("Linear Regression", "lr", linear_regressor, True),
    "forest": ModelSpec("Random Forest", "rf", forest_regressor, False),
    "boosted": ModelSpec("Gradient-Boosted Tree", "gbt_v2", boosted_regressor, False),
}


# ---------------------------------------------------------------------------
# Preparation


@dataclass
class PreparedSplits:
    train_path: str
    test_path: str
    checks: dict[str, list] = field(default_factory=dict)
    feature_model_path: str | None = None
    vectors_path: str | None = None


def prepare_splits(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    seed: int = SPLIT_SEED,
    train_fraction: float = TRAIN_FRACTION,
    features_dir: str | None = None,
    run_checks: bool = True,
) -> PreparedSplits:
    """Clean, check, split and write train and test as compressed headed CSV (overwriting).

    Checks before cleaning: duplicates, NULLs and the five-number summary of
    price, area and lease year. After cleaning: NULLs and an approximate range
    check of the derived features. Each check is one small aggregation whose
    result rows are returned in ``checks``. Each split is written as one headed
    CSV folder with parallel part files. With a ``features_dir``, the preparation
    feature pipeline is fitted on the complete rows of the train split and saved
    there, next to both splits with their ``features`` vectors (as Parquet,
    partitioned by ``split``); a missing number is NaN in a vector. Without a
    complete train row there is nothing to fit, and both paths stay None.
    """
    checks = {}
    if run_checks:
        checks["duplicates_before"] = stored_duplicate_count(raw).collect()
        checks["nulls_before"] = prof.null_counts(raw).collect()
        checks["five_numbers_before"] = prof.five_number_summary(raw, OUTLIER_CHECK_COLUMNS).collect()
    split = clean_with_split(raw, seed, train_fraction)
    # One pass writes both splits: out_dir/split=train and out_dir/split=test.
    split.select(*CLEAN_COLUMNS, "split").write.mode("overwrite").partitionBy("split").options(
        **SPLIT_WRITE
    ).csv(out_dir)
    train_path, test_path = f"{out_dir}/split=train", f"{out_dir}/split=test"
    for path in (train_path, test_path):
        if read_if_present(spark.read.text, path) is None:  # no row fell into this split
            spark.createDataFrame([], CLEAN).write.options(**CSV_EXACT_WRITE).csv(path)
    prepared = PreparedSplits(train_path, test_path, checks)
    if not (run_checks or features_dir):
        return prepared
    # The written text is parsed once for all that follows.
    both = materialize(read_both_splits(spark, prepared), "prepared-rows")
    if run_checks:
        checks["nulls_after"] = prof.null_counts(both.drop("split")).collect()
        checks["ranges_after"] = prof.approx_five_number_summary(both, DERIVED_FEATURES).collect()
    complete = both.where("split = 'train'").drop("split").na.drop(subset=CATEGORICAL + PREPARATION_NUMERIC)
    if features_dir and not complete.isEmpty():
        prepared.feature_model_path, prepared.vectors_path = f"{features_dir}/model", f"{features_dir}/vectors"
        model = Pipeline(stages=feature_stages("preparation")).fit(complete)
        model.write().overwrite().save(prepared.feature_model_path)
        vectors = model.transform(both).select(*CLEAN_COLUMNS, "split", "features")
        vectors.write.mode("overwrite").partitionBy("split").parquet(prepared.vectors_path)
    return prepared


def read_both_splits(spark: SparkSession, prepared: PreparedSplits) -> DataFrame:
    """The train and test rows with their ``split``."""
    train = read_split(spark, prepared.train_path).withColumn("split", F.lit("train"))
    return train.unionByName(read_split(spark, prepared.test_path).withColumn("split", F.lit("test")))


def sale_feature_prep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, check, split 80/20, write the splits and their feature vectors; return the rows with their split."""
    out_dir = fresh_dir(spark, "prep")
    raw = read_table(spark, tables_dir, "resale_raw")
    return read_both_splits(spark, prepare_splits(spark, raw, f"{out_dir}/data", features_dir=f"{out_dir}/features"))


# ---------------------------------------------------------------------------
# Training and scoring


def run_training(
    spark: SparkSession,
    spec: ModelSpec,
    train_path: str,
    test_path: str | None,
    model_dir: str,
    metrics_path: str | None,
    log_metrics: bool = True,
    run_time: dt.datetime | None = None,
    evaluate: bool = True,
) -> dict:
    """Load, fit, save, score, evaluate and (unless switched off) log one model.

    Without a test path the model is scored on its training rows, and the
    result says so. With ``evaluate=False`` the model is only fitted and
    saved. Returns the metrics, the run id and the saved path.
    """
    train = materialize(training_rows(read_split(spark, train_path)), "train-rows")
    regressor = spec.build()
    model = fit_price_model(regressor, train, spec.scale_features)
    saved = f"{model_dir.rstrip('/')}/{spec.subdir}"
    model.write().overwrite().save(saved)
    scored_on = "test" if test_path else "train"
    if not evaluate:
        return {"metrics": None, "run_id": None, "model_path": saved, "scored_on": None}
    rows = training_rows(read_split(spark, test_path or train_path))
    if isinstance(regressor, TREES):
        rows = evenly_spread(rows)
    metrics = evaluate_regression(model.transform(rows))
    run_id = None
    if log_metrics and metrics_path:
        run_id = metrics_log.save_metrics(spark, metrics, metrics_path, spec.name, run_time)
    return {"metrics": metrics, "run_id": run_id, "model_path": saved, "scored_on": scored_on}


def score(model_path: str, rows: DataFrame) -> DataFrame:
    """Load a saved price model and add ``prediction`` to every row."""
    return PipelineModel.load(model_path).transform(rows)


def _train_one(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    work = fresh_dir(spark, f"model-{key}")
    prepared = prepare_splits(
        spark, read_table(spark, tables_dir, "resale_raw"), f"{work}/data", run_checks=False
    )
    log_path = f"{work}/metrics_log"
    result = run_training(
        spark, MODELS[key], prepared.train_path, prepared.test_path, f"{work}/models", log_path
    )
    return metrics_log.read_log(spark, log_path).where(F.col("run_id") == result["run_id"])


def price_model_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save, score and log the ridge price model; return its logged metric rows."""
    return _train_one(spark, tables_dir, "linear")


def price_model_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save, score and log the random forest price model; return its logged metric rows."""
    return _train_one(spark, tables_dir, "forest")


def price_model_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save, score and log the boosted-tree price model; return its logged metric rows."""
    return _train_one(spark, tables_dir, "boosted")


def model_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every clean sale with the saved ridge model (loaded from storage).

    The written splits hold all clean sales, so they needn't be cleaned again.
    """
    work = fresh_dir(spark, "scoring")
    raw = read_table(spark, tables_dir, "resale_raw")
    prepared = prepare_splits(spark, raw, f"{work}/data", run_checks=False)
    result = run_training(
        spark, MODELS["linear"], prepared.train_path, prepared.test_path, f"{work}/models", None, False,
        evaluate=False,
    )
    rows = training_rows(read_both_splits(spark, prepared))
    return score(result["model_path"], rows).select(*REQUIRED_COLUMNS, "prediction")


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three price models fitted on one shared split, held-out metrics side by side.

    Both splits are read and encoded once; all models are fitted on these vectors,
    side by side, so that the many short steps of one leave no core idle.
    """
    work = fresh_dir(spark, "comparison")
    prepared = prepare_splits(spark, read_table(spark, tables_dir, "resale_raw"), f"{work}/data", run_checks=False)
    train = materialize(training_rows(read_split(spark, prepared.train_path)), "comparison-rows")
    encoders = Pipeline(stages=feature_stages("training", scale=False)).fit(train)
    test = training_rows(read_split(spark, prepared.test_path))
    fitting, held_out = (materialize(encoders.transform(rows).select(LABEL, "features"), "comparison-vectors") for rows in (train, test))
    held_out = evenly_spread(held_out)

    def compared(spec: ModelSpec) -> tuple:
        regressor, scaler = spec.build(), []
        if spec.scale_features:
            scaler = [StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True)]
            regressor = regressor.setFeaturesCol("scaled")
        m = evaluate_regression(fit_on_vectors(regressor, fitting, scaler).transform(held_out))
        return spec.name, m["rmse"], m["mae"], m["r2"], m["mse"], m["mape"], m["count"]

    with ThreadPoolExecutor(len(MODELS)) as pool:
        rows = list(pool.map(compared, MODELS.values()))
    return spark.createDataFrame(
        rows, "model string, rmse double, mae double, r2 double, mse double, mape double, count double"
    )


# ---------------------------------------------------------------------------
# Feature tables


def training_rows_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model input rows of the clean sales."""
    return training_rows(clean_table(read_table(spark, tables_dir, "resale_raw")))


def category_table(rows: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """Index of each category by falling frequency, ties by value (binary order).

    Same order as ``StringIndexer(stringOrderType='frequencyDesc')``. One
    unpivoted count gives every column's frequencies in one pass; each column
    also gets a NULL row with index k (its number of categories), standing
    for NULL and unseen values.
    """
    long = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in columns])).alias(
            "_c"
        )
    ).select("_c.*")
    counts = (
        long.where(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("category").asc())
    indexed = counts.select(
        "column_name", "category", (F.row_number().over(w) - 1).cast("int").alias("category_index"), "rows"
    )
    unseen = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("category_index")).select(
        "column_name", F.lit(None).cast("string").alias("category"), "category_index", F.lit(0).cast("long").alias("rows")
    )
    return indexed.unionByName(unseen).orderBy("column_name", "category_index")


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category indexes of town, flat type and flat model as the price models encode them."""
    return category_table(training_rows_load(spark, tables_dir))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training feature vector (unscaled) of each model input row, as an array."""
    rows = materialize(training_rows_load(spark, tables_dir), "feature-rows")
    model = Pipeline(stages=feature_stages("training", scale=False)).fit(rows)
    return model.transform(rows).select(*REQUIRED_COLUMNS, vector_to_array("features").alias("features"))


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preparation feature vector (centred, unit sample stddev) of each complete clean row."""
    clean = clean_table(read_table(spark, tables_dir, "resale_raw"))
    complete = materialize(clean.na.drop(subset=CATEGORICAL + PREPARATION_NUMERIC), "scaled-rows")
    model = Pipeline(stages=feature_stages("preparation")).fit(complete)
    return model.transform(complete).select(*CLEAN_COLUMNS, vector_to_array("features").alias("features"))


def saved_vectors(model_path: str, rows: DataFrame) -> DataFrame:
    """The preparation feature vectors of the complete rows, from saved encoders and scaler."""
    complete = rows.na.drop(subset=CATEGORICAL + PREPARATION_NUMERIC)
    return PipelineModel.load(model_path).transform(complete).withColumn("features", vector_to_array("features"))


def split_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test sales with feature vectors whose encoders and scaler know the train split only.

    Preparation writes the splits, the encoders and the vectors; the vectors
    returned are computed again from the encoders as saved.
    """
    work = fresh_dir(spark, "split-vectors")
    raw = read_table(spark, tables_dir, "resale_raw")
    prepared = prepare_splits(spark, raw, f"{work}/data", features_dir=f"{work}/features", run_checks=False)
    if prepared.feature_model_path is None:
        raise ValueError("no complete row to fit the encoders on")
    vectors = saved_vectors(prepared.feature_model_path, read_both_splits(spark, prepared))
    return vectors.select(*CLEAN_COLUMNS, "split", "features")


# ---------------------------------------------------------------------------
# Command line


def main(argv: list[str] | None = None) -> int:
    """Train one price model from written splits: ``python -m tessera.plans.pricing``."""
    parser = argparse.ArgumentParser(description="Train, save and evaluate a resale price model.")
    parser.add_argument("model", choices=sorted(MODELS))
    parser.add_argument("--train", required=True, help="train split written by preparation")
    parser.add_argument("--test", default=None, help="test split; without it the train rows are scored")
    parser.add_argument("--model-dir", required=True, help="folder for saved models")
    parser.add_argument("--metrics", default=None, help="headed CSV metrics log to append to")
    parser.add_argument("--no-metrics", action="store_true", help="do not append to the metrics log")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tessera-train-{args.model}").getOrCreate()
    result = run_training(
        spark, MODELS[args.model], args.train, args.test, args.model_dir, args.metrics, not args.no_metrics
    )
    print({k: v for k, v in result.items()})
    return 0


if __name__ == "__main__":
    sys.exit(main())


# ---------------------------------------------------------------------------
# Model input rows and category indexes stated in plain DuckDB SQL, for testing.
_NUMERIC_DOUBLES = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in TRAINING_NUMERIC + [LABEL])
_COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL" for c in CATEGORICAL]
    + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in TRAINING_NUMERIC + [LABEL]]
)

TRAINING_ROWS_LOAD_SQL = f"""
SELECT * FROM (SELECT {', '.join(CATEGORICAL)}, {_NUMERIC_DOUBLES} FROM ({CLEAN_FEATURES_SQL}))
WHERE {_COMPLETE}
"""

CATEGORY_INDEX_SQL = f"""
WITH rows AS ({TRAINING_ROWS_LOAD_SQL}),
long AS (
  SELECT 'town' AS column_name, town AS category FROM rows
  UNION ALL SELECT 'flat_type', flat_type FROM rows
  UNION ALL SELECT 'flat_model', flat_model FROM rows
),
counts AS (SELECT column_name, category, CAST(COUNT(*) AS BIGINT) AS rows FROM long GROUP BY ALL)
SELECT column_name, category,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY rows DESC, category ASC) - 1 AS INTEGER) AS category_index,
       rows
FROM counts
UNION ALL
SELECT column_name, NULL, CAST(COUNT(*) AS INTEGER), CAST(0 AS BIGINT) FROM counts GROUP BY column_name
ORDER BY column_name, category_index
"""
