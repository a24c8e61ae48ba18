"""The weekly sales feed: streaming ingestion into current state, monthly revenue, audit.

The feed delivers sale records keyed by ``record_id``; a record may be
replayed, repeated exactly, or re-sent later with a corrected price, and a
sale may arrive months after its sale month. The current version of a record
is its row with the latest ``received_at``.

Streaming design: each micro-batch adds the latest version per record that it
delivered to a written table of versions, and readers take the latest version
of every record in that table. A micro-batch thus writes only what arrived,
however many records there are. Because a maximum over ``(received_at, ...)``
is idempotent and order-free, the result is the same however the stream is cut
into micro-batches, in whatever order rows arrive, and when a micro-batch is
written again after a restart from the checkpoint. No row is dropped for
lateness, since the key is the record, not event time. Monthly revenue is
derived from the current versions when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import parsing as P
from tessera.functions.sql_fragments import sql_month_number, sql_month_year
from tessera.operators.ranking import previous_row
from tessera.session import fresh_dir
from tessera.sources.schemas import RESALE_FEED, SALE_COLUMNS
from tessera.sources.tables import read_table, stream_path

FEED_COLUMNS = RESALE_FEED.fieldNames()
_VERSION_FIELDS = [c for c in FEED_COLUMNS if c not in ("record_id", "received_at")]


def feed_stream(
    spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed as a stream of Parquet files landing in ``source_dir``, read with its declared schema.

    ``file_glob`` restricts the stream to matching file names when the folder
    holds other files too.
    """
    reader = spark.readStream.schema(RESALE_FEED)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def latest_versions(feed: DataFrame) -> DataFrame:
    """Latest version per record_id (batch or streaming input)."""
    agg = feed.groupBy("record_id").agg(F.max(F.struct("received_at", *_VERSION_FIELDS)).alias("_v"))
    return agg.select("record_id", "_v.received_at", *[f"_v.{c}" for c in _VERSION_FIELDS]).select(*FEED_COLUMNS)


def monthly_revenue(current: DataFrame) -> DataFrame:
    """Sales and revenue per parsed sale month over current record versions."""
    return (
        current.select(
            P.month_year("month").alias("year"), P.month_number("month").alias("month_num"), "resale_price"
        )
        .where(F.col("year").isNotNull())
        .groupBy("year", "month_num")
        .agg(F.count(F.lit(1)).cast("long").alias("sales"), F.sum("resale_price").alias("revenue"))
    )


def start_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the feed ingestion stream.

    Adds to ``out_dir/versions``, which ``read_current`` and ``read_monthly``
    read. Progress lives in ``checkpoint_dir``; restarting with the same folder
    resumes without loss or duplicates.
    """
    versions = f"{out_dir}/versions"
    writer = (
        feed_stream(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda delivered, _: latest_versions(delivered).write.mode("append").parquet(versions))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per record_id: its latest version so far."""
    return latest_versions(spark.read.schema(RESALE_FEED).parquet(f"{out_dir}/versions"))


def read_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sales and revenue per sale month so far."""
    return monthly_revenue(read_current(spark, out_dir))


def _run_to_end(spark: SparkSession, tables_dir: str) -> str:
    work = fresh_dir(spark, "feed")
    query = start_feed_ingest(spark, stream_path(tables_dir, "resale_feed"), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return f"{work}/out"


def resale_feed_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into a written table of versions; return the current version of each record."""
    return read_current(spark, _run_to_end(spark, tables_dir))


def monthly_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed and return monthly sales and revenue over the current versions."""
    return read_monthly(spark, _run_to_end(spark, tables_dir))


# ---------------------------------------------------------------------------
# Delivery audit (batch)


def batch_audit(feed: DataFrame) -> DataFrame:
    """Per delivery batch: rows, exact repeats, replays, corrections, late sales, bad months.

    Exact copies are collapsed first (a map-side partial aggregate) and carry
    their multiplicity, so each version appears once. Rows equal in
    (record_id, received_at) are copies, so each version's predecessor is well
    defined; it is found without holding all versions of a record in one
    task (see ``previous_row``), so a record replayed very many times is
    split across tasks.
    """
    copies = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    versions = previous_row(copies, "record_id", "received_at", SALE_COLUMNS)
    prev_seen = F.col("_prev_received_at").isNotNull()
    same_sale = F.lit(True)
    for c in SALE_COLUMNS:
        same_sale = same_sale & F.col(f"_prev_{c}").eqNullSafe(F.col(c))
    sale_month = P.sale_month_start("month")
    late = sale_month.isNotNull() & (sale_month <= F.add_months(P.utc_month_start("received_at"), -2))
    flagged = versions.select(
        "batch_id",
        "_copies",
        (prev_seen & same_sale).alias("_replay"),
        (prev_seen & ~same_sale).alias("_correction"),
        late.alias("_late"),
        P.month_number("month").isNull().alias("_bad_month"),
    )

    def weighted(flag: str):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("_copies"))), F.lit(0)).cast("long")

    return (
        flagged.groupBy("batch_id")
        .agg(
            F.sum("_copies").cast("long").alias("rows"),
            F.sum(F.col("_copies") - 1).cast("long").alias("exact_repeats"),
            weighted("_replay").alias("replays"),
            weighted("_correction").alias("corrections"),
            weighted("_late").alias("late_sales"),
            weighted("_bad_month").alias("bad_months"),
        )
        .orderBy("batch_id")
    )


def feed_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of every feed delivery batch."""
    return batch_audit(read_table(spark, tables_dir, "resale_feed"))


# ---------------------------------------------------------------------------
# Final results stated in plain DuckDB SQL over the whole feed, for testing.

_LATEST_SQL = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY received_at DESC) AS rn FROM resale_feed
  ) WHERE rn = 1
)
"""

RESALE_FEED_STREAM_INGEST_SQL = f"WITH {_LATEST_SQL} SELECT * FROM latest"

MONTHLY_REVENUE_STREAM_SQL = f"""
WITH {_LATEST_SQL}
SELECT {sql_month_year('month')} AS year, {sql_month_number('month')} AS month_num,
       CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(resale_price) AS DOUBLE) AS revenue
FROM latest WHERE {sql_month_year('month')} IS NOT NULL GROUP BY 1, 2
"""

_SALE_EQ = " AND ".join(f"v.{c} IS NOT DISTINCT FROM p.{c}" for c in SALE_COLUMNS)

FEED_BATCH_AUDIT_SQL = f"""
WITH versions AS (SELECT DISTINCT * FROM resale_feed),
prev AS (
  SELECT v.record_id, v.received_at,
         (SELECT MAX(p.received_at) FROM versions p WHERE p.record_id = v.record_id AND p.received_at < v.received_at) AS prev_at
  FROM versions v
),
flags AS (
  SELECT v.record_id, v.received_at,
         pr.prev_at IS NOT NULL AND EXISTS (
           SELECT 1 FROM versions p WHERE p.record_id = v.record_id AND p.received_at = pr.prev_at AND {_SALE_EQ}
         ) AS replay,
         pr.prev_at IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM versions p WHERE p.record_id = v.record_id AND p.received_at = pr.prev_at AND {_SALE_EQ}
         ) AS correction
  FROM versions v JOIN prev pr ON v.record_id = pr.record_id AND v.received_at = pr.received_at
),
rows_ AS (
  SELECT f.*, r.batch_id, r.month,
         make_date({sql_month_year('r.month')}, {sql_month_number('r.month')}, 1) AS sale_month,
         CAST(date_trunc('month', CAST(r.received_at AS TIMESTAMP)) AS DATE) AS received_month
  FROM resale_feed r JOIN flags f ON r.record_id = f.record_id AND r.received_at = f.received_at
),
repeats AS (
  SELECT batch_id, SUM(c - 1) AS exact_repeats
  FROM (SELECT batch_id, COUNT(*) AS c FROM resale_feed GROUP BY {", ".join(FEED_COLUMNS)}) GROUP BY batch_id
)
SELECT r.batch_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(MAX(p.exact_repeats) AS BIGINT) AS exact_repeats,
       CAST(COUNT(*) FILTER (WHERE replay) AS BIGINT) AS replays,
       CAST(COUNT(*) FILTER (WHERE correction) AS BIGINT) AS corrections,
       CAST(COUNT(*) FILTER (WHERE sale_month IS NOT NULL AND sale_month <= received_month - INTERVAL 2 MONTH) AS BIGINT) AS late_sales,
       CAST(COUNT(*) FILTER (WHERE sale_month IS NULL) AS BIGINT) AS bad_months
FROM rows_ r JOIN repeats p ON r.batch_id = p.batch_id
GROUP BY r.batch_id ORDER BY r.batch_id
"""
