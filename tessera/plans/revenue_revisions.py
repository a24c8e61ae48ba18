"""How each sale month's revenue grew and was corrected from delivery to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.functions.sql_fragments import sql_month_number, sql_month_year, sql_round2
from tessera.sources.tables import read_table

MONTH = ["year", "month_num"]


def revenue_revisions(feed: DataFrame) -> DataFrame:
    """Sales and revenue of every sale month as known after each delivery batch.

    A delivery that changes what is known of a record takes the old version out of its month and adds the
    new one. Only these changes are summed, per month and batch, so no past state is ever
    computed again; the running sums go over one row per month and batch.
    ``revenue_pct`` compares with what is known after the last batch.
    """
    version = F.struct("received_at", P.month_year("month").alias("year"), P.month_number("month").alias("month_num"), "resale_price")
    delivered = feed.groupBy("record_id", "batch_id").agg(F.max(version).alias("version"))
    by_batch = Window.partitionBy("record_id").orderBy("batch_id")
    known = delivered.withColumn("new", F.max("version").over(by_batch))
    known = known.withColumn("old", F.lag("new").over(by_batch)).where(~F.col("new").eqNullSafe(F.col("old")))
    steps = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("version")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("version")))
    changes = known.select("batch_id", F.inline(steps)).select("batch_id", "sign", "version.*").where(F.col("year").isNotNull())
    changes = changes.groupBy(*MONTH, "batch_id").agg(
        F.sum("sign").alias("sales"),
        F.sum(F.when(F.col("resale_price").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.col("sign") * F.col("resale_price")).alias("revenue"),
    )

    # Every month has a row for every batch, also for those that changed nothing.
    batches = feed.agg(F.collect_set("batch_id").alias("batches"))
    grid = changes.select(*MONTH).distinct().join(F.broadcast(batches)).select(*MONTH, F.explode("batches").alias("batch_id"))
    so_far = Window.partitionBy(*MONTH).orderBy("batch_id")
    sums = grid.join(changes, [*MONTH, "batch_id"], "left").select(
        *MONTH, "batch_id", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("sales", "priced", "revenue")]
    )
    states = sums.withColumn("revenue", F.when(F.col("priced") > 0, F.col("revenue").cast("double")))
    final = F.last("revenue").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.round(F.when(F.col("final") != 0, F.col("revenue") / F.col("final") * 100), 2)
    return states.withColumn("final", final).where("sales > 0").select(*MONTH, "batch_id", "sales", "revenue", share.alias("revenue_pct"))


def monthly_revenue_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales and revenue as known after each delivery of the feed."""
    return revenue_revisions(read_table(spark, tables_dir, "resale_feed"))


# The same by working out the whole state after each batch, for testing.
MONTHLY_REVENUE_REVISIONS_SQL = f"""
WITH known AS (
  SELECT b.batch_id, f.record_id, ARG_MAX(f, f.received_at) AS v
  FROM (SELECT DISTINCT batch_id FROM resale_feed) b JOIN resale_feed f ON f.batch_id <= b.batch_id
  GROUP BY b.batch_id, f.record_id
),
dated AS (
  SELECT {sql_month_year('v.month')} AS year, {sql_month_number('v.month')} AS month_num, batch_id, v.resale_price AS price
  FROM known
),
states AS (
  SELECT year, month_num, batch_id, COUNT(*) AS sales, SUM(price) AS revenue
  FROM dated WHERE year IS NOT NULL GROUP BY year, month_num, batch_id
),
latest AS (SELECT year, month_num, revenue AS final FROM states WHERE batch_id = (SELECT MAX(batch_id) FROM resale_feed))
SELECT s.year, s.month_num, s.batch_id, CAST(s.sales AS BIGINT) AS sales, s.revenue,
       CASE WHEN final <> 0 THEN {sql_round2('s.revenue / final * 100')} END AS revenue_pct
FROM states s LEFT JOIN latest USING (year, month_num)
"""
