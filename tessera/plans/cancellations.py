"""How likely each hotel booking is to be cancelled, learned from past bookings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.dedupe import distinct_rows
from tessera.plans.pricing import split_column
from tessera.session import fresh_dir, materialize
from tessera.sources.schemas import HOTEL_BOOKINGS
from tessera.sources.tables import read_table

OUTCOME = "is_canceled"
#: The status is only known once the booking has ended, and names the outcome.
AFTERWARDS = [OUTCOME, "reservation_status"]
#: A number that only names an agency.
AGENT = "agent"
KNOWN_BEFORE = [f for f in HOTEL_BOOKINGS.fields if f.name not in AFTERWARDS]
NAMES = [f.name for f in KNOWN_BEFORE if isinstance(f.dataType, T.StringType) or f.name == AGENT]
AMOUNTS = [f.name for f in KNOWN_BEFORE if f.name not in NAMES]


def cancellation_pipeline() -> Pipeline:
    """Encoders and a logistic regression over all that is known before a stay.

    A missing amount counts as 0 and is marked as missing; missing names and
    names not seen in training share a slot of their own. Agencies and countries
    bring hundreds of slots with few bookings each, so the penalty is one that
    sets the weight of slots without a clear effect to 0.
    """
    amounts = [f"coalesce(nullif(double({c}), double('NaN')), 0D) AS {c}_amount" for c in AMOUNTS]
    missing = [f"double({c} IS NULL OR isnan({c})) AS {c}_missing" for c in AMOUNTS]
    names = [f"string({c}) AS {c}_name" for c in NAMES]
    fill = SQLTransformer(statement=f"SELECT *, {', '.join(amounts + missing + names)} FROM __THIS__")
    indexer = StringIndexer(
        inputCols=[f"{c}_name" for c in NAMES], outputCols=[f"{c}_index" for c in NAMES], handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    encoder = OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=[f"{c}_slots" for c in NAMES], handleInvalid="keep")
    inputs = [f"{c}_{kind}" for c in AMOUNTS for kind in ("amount", "missing")] + encoder.getOutputCols()
    regression = LogisticRegression(featuresCol="booking_features", labelCol=OUTCOME, regParam=0.02, elasticNetParam=1.0)
    return Pipeline(stages=[fill, indexer, encoder, VectorAssembler(inputCols=inputs, outputCol="booking_features"), regression])


def cancel_probabilities(model_path: str, bookings: DataFrame) -> DataFrame:
    """The bookings with ``cancel_probability`` by the model saved at ``model_path``."""
    scored = PipelineModel.load(model_path).transform(bookings)
    return scored.select(*bookings.columns, vector_to_array("probability")[1].alias("cancel_probability"))


def booking_cancellation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the cancellation model on 80% of the distinct bookings, then apply it to all as saved."""
    columns = HOTEL_BOOKINGS.fieldNames()
    bookings = distinct_rows(read_table(spark, tables_dir, "hotel_bookings"))
    bookings = materialize(bookings.withColumn("split", split_column(columns)), "bookings")
    saved = f"{fresh_dir(spark, 'cancellations')}/model"
    cancellation_pipeline().fit(bookings.where("split = 'train'")).write().overwrite().save(saved)
    return cancel_probabilities(saved, bookings)
