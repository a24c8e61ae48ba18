"""Watching a saved price model's error on sales that arrive after its training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import null_safe_join
from tessera.plans.features import derive_features
from tessera.plans.pricing import LABEL, MODELS, prepare_splits, run_training, score, training_rows
from tessera.plans.star_jobs import current_feed_versions
from tessera.session import fresh_dir
from tessera.sources.schemas import SALE_COLUMNS
from tessera.sources.tables import read_table

MONTH = ["transaction_year", "transaction_month"]


def unseen_sales(current: DataFrame, history: DataFrame) -> DataFrame:
    """The records whose sale doesn't stand in the history, NULL equal to NULL.

    The history meets the deliveries in an inner join, whose smaller side can be
    broadcast, so that a long history needn't be shuffled to find a few known sales.
    """
    known = null_safe_join(history.select(*SALE_COLUMNS), current.select("record_id", *SALE_COLUMNS), SALE_COLUMNS)
    return current.join(known.select("record_id").distinct(), "record_id", "left_anti")


def error_by_month(predictions: DataFrame) -> DataFrame:
    """Sales, rmse, mae, mape and bias (prediction less price) of each sale month, in one aggregation.

    ``mape`` leaves out prices of 0 and is NULL where all are.
    """
    error = F.col("prediction") - F.col(LABEL)
    return (
        predictions.groupBy(*[F.col(c).cast("int").alias(c) for c in MONTH])
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(F.when(F.col(LABEL) != 0, F.abs(error / F.col(LABEL)) * 100)).alias("mape"),
            F.avg(error).alias("bias"),
        )
        .orderBy(*MONTH)
    )


def model_drift(model_path: str, current: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly errors of the price model saved at ``model_path`` on the sales it can't have seen."""
    fresh = derive_features(unseen_sales(current, history))
    return error_by_month(score(model_path, training_rows(fresh)))


def price_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the ridge price model on the history, then report its error on the feed by sale month."""
    work = fresh_dir(spark, "drift")
    history = read_table(spark, tables_dir, "resale_raw")
    prepared = prepare_splits(spark, history, f"{work}/data", run_checks=False)
    trained = run_training(
        spark, MODELS["linear"], prepared.train_path, prepared.test_path, f"{work}/models", None, False, evaluate=False
    )
    return model_drift(trained["model_path"], current_feed_versions(read_table(spark, tables_dir, "resale_feed")), history)
