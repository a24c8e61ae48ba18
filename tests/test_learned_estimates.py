"""Price ranges, price drivers and cancellation probabilities."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tessera.plans import cancellations, price_range, pricing
from tessera.sources.schemas import HOTEL_BOOKINGS


def test_ranges_follow_the_errors_of_each_band(spark):
    errors = [(100.0 + i / 1000, float(i % 101 - 50)) for i in range(1010)] + [(900.0 + i / 1000, float(i % 101) * 10) for i in range(1010)]
    errors = spark.createDataFrame(errors, "prediction double, error double")
    model = PipelineModel([*price_range.range_stages(errors, coverage=0.9, bands=2)])
    cheap, dear = model.transform(spark.createDataFrame([(50.0,), (5000.0,)], "prediction double")).collect()
    assert (cheap.price_low, cheap.price_high) == pytest.approx((50 - 45, 50 + 45), abs=1)
    assert (dear.price_low, dear.price_high) == pytest.approx((5000, 5000 + 950), abs=51)


def test_nine_in_ten_prices_lie_in_their_range(spark, sf001):
    rows = price_range.price_estimate_range(spark, sf001).toPandas()
    assert (rows.price_low <= rows.prediction).all() and (rows.prediction <= rows.price_high).all()
    test = rows[rows.split == "test"].sort_values("prediction")
    inside = test.resale_price.between(test.price_low, test.price_high).to_numpy()
    third = len(inside) // 3
    assert all(0.85 < part.mean() < 0.95 for part in (inside, inside[:third], inside[third : 2 * third], inside[2 * third :]))
    assert len(rows) == pricing.training_rows_load(spark, sf001).count()


def test_cancellations(spark, sf001, scratch):
    rows = cancellations.booking_cancellation_model(spark, sf001)
    assert rows.columns == [*HOTEL_BOOKINGS.fieldNames(), "split", "cancel_probability"]
    test = rows.where("split = 'test'")
    area = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="is_canceled").evaluate(test)
    means = test.agg(F.avg("cancel_probability"), F.avg("is_canceled")).first()
    assert area > 0.6 and means[0] == pytest.approx(means[1], abs=0.05)

    bookings = rows.drop("cancel_probability", "split")
    cancellations.cancellation_pipeline().fit(bookings.limit(500)).save(f"{scratch}/model")
    booking = bookings.limit(1)
    ended = booking.withColumn("is_canceled", 1 - F.col("is_canceled")).withColumn("reservation_status", F.lit(None).cast("string"))
    empty = spark.createDataFrame([(None,) * len(HOTEL_BOOKINGS)], HOTEL_BOOKINGS)
    odd = booking.withColumns({"country": F.lit("nowhere"), "adr": F.lit(float("nan"))})
    first, second, *others = cancellations.cancel_probabilities(f"{scratch}/model", booking.union(ended).union(empty).union(odd)).collect()
    assert first.cancel_probability == second.cancel_probability
    assert all(0 <= r.cancel_probability <= 1 for r in others)
