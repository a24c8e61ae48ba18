"""The previous row of each key, with one hot key spread over many tasks."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ranking import previous_row


def test_previous_row_matches_a_plain_window_with_a_hot_key(spark):
    hot = spark.range(0, 3000).select(F.lit(7).alias("k"), F.col("id").alias("t"), (F.col("id") % 5).alias("v"))
    cold = spark.range(0, 500).select((F.col("id") % 40 + 100).alias("k"), F.col("id").alias("t"),
                                      F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("v"))
    df = hot.unionByName(cold)
    got = previous_row(df, "k", "t", ["v"], partitions=8).select("k", "t", "v", "_prev_t", "_prev_v")
    w = Window.partitionBy("k").orderBy("t")
    expected = df.select("k", "t", "v", F.lag("t").over(w).alias("_prev_t"), F.lag("v").over(w).alias("_prev_v"))
    assert got.count() == df.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
