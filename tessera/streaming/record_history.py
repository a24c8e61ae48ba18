"""Every version of each feed record with its period of validity, for reports as of a past moment."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.ranking import previous_row
from tessera.session import fresh_dir
from tessera.sources.schemas import RESALE_FEED, SALE_COLUMNS
from tessera.sources.tables import stream_path
from tessera.streaming.feed import feed_stream


def start_history_stream(
    spark: SparkSession, source_dir: str, history_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Add all delivered rows to the table at ``history_dir``, exact repeats of a micro-batch once.

    A micro-batch that is written again after a stop repeats its rows, which readers take once.
    """
    return (
        feed_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda delivered, _: delivered.dropDuplicates().write.mode("append").parquet(history_dir))
        .trigger(availableNow=True)
        .start()
    )


def record_versions(delivered: DataFrame) -> DataFrame:
    """One row per version of each record, from all rows delivered so far in any order.

    A row begins a version if its sale differs from that of the record's row before it, NULL equal to
    NULL. Replays add nothing, and a value changed back is a version again. ``valid_to`` is NULL for
    the current version. Rows of one record may span tasks until its replays are gone.
    """
    rows = delivered.select("record_id", "received_at", *SALE_COLUMNS).dropDuplicates(["record_id", "received_at"])
    followed = previous_row(rows, "record_id", "received_at", SALE_COLUMNS)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in SALE_COLUMNS])
    changes = followed.where(F.col("_prev_received_at").isNull() | ~same)
    in_order = Window.partitionBy("record_id").orderBy("received_at")
    return changes.select(
        "record_id",
        F.row_number().over(in_order).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"),
        *SALE_COLUMNS,
    )


def read_versions(spark: SparkSession, history_dir: str) -> DataFrame:
    return record_versions(spark.read.schema(RESALE_FEED).parquet(history_dir))


def resale_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into a written history and return every version of each record."""
    work = fresh_dir(spark, "record-history")
    start_history_stream(spark, stream_path(tables_dir, "resale_feed"), f"{work}/rows", f"{work}/checkpoint").awaitTermination()
    return read_versions(spark, f"{work}/rows")


# The same in DuckDB SQL, for testing.
_SALE = ", ".join(SALE_COLUMNS)
RESALE_RECORD_HISTORY_SQL = f"""
WITH delivered AS (SELECT DISTINCT record_id, received_at, {_SALE} FROM resale_feed),
followed AS (
  SELECT *, ROW({_SALE}) IS NOT DISTINCT FROM LAG(ROW({_SALE})) OVER (PARTITION BY record_id ORDER BY received_at) AS same
  FROM delivered
)
SELECT record_id, CAST(ROW_NUMBER() OVER versions AS INTEGER) AS version, received_at AS valid_from,
       LEAD(received_at) OVER versions AS valid_to, {_SALE}
FROM followed WHERE NOT same
WINDOW versions AS (PARTITION BY record_id ORDER BY received_at)
"""
