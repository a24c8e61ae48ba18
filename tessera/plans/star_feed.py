"""Record-aware merging of feed deliveries into a written star, batch by batch.

A merge must remember which fact row holds each record's sale, so that a
correction arriving later replaces the row of the version it supersedes. That
memory is the ``records`` table next to the star. It is only ever appended to:
each merge adds the versions it took in, and a record's newest entry counts. A
merge scans its few narrow columns but joins, groups and shuffles only the
entries of records and fact rows that the delivery touches.

One merge step, for a delivery (or micro-batch):

1. the latest version per record in the delivery is compared with the
   records table; only newer versions are changes (replays, repeats and late
   older versions change nothing, so re-applying a delivery is a no-op);
2. new dimension members are appended with ids above the maximum;
3. each changed record's sale is looked up in the fact by member ids and
   price. A sale already present is shared; otherwise, when the record's old
   fact row is referenced by no other record and was not built from the
   history, the new sale takes over that row's id (the correction replaces
   the row); any remaining new sales are appended, first with ids that removed
   rows left free, then with new ones;
4. old rows left unreferenced are removed, and their ids noted as free in the
   ``free_ids`` table unless a new sale took them; the new versions are added
   to the records table.

Facts are rewritten only when a delivery replaces or removes rows; otherwise
new rows are appended in place. Every step reads the star as it is on disk, so
a step that stopped half way is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.joins import null_safe_join
from tessera.operators.numbering import dense_ids
from tessera.operators.star import DIMENSIONS, FACT_COLUMNS, finish_dimension
from tessera.plans.star_jobs import (
    FACT_PARTITION,
    current_feed_versions,
    overwrite_fact_months,
    read_star,
    write_star,
    write_star_table,
)
from tessera.session import fresh_dir, materialize
from tessera.sources.schemas import FACT_TOP, FEED_RECORDS, FREE_IDS, HISTORY_TOP, SALE_COLUMNS
from tessera.sources.tables import CSV_EXACT_WRITE, read_if_present, read_table, stream_path
from tessera.streaming.feed import feed_stream

RECORDS = FEED_RECORDS
ID_COLS = [DIMENSIONS[n][0] for n in DIMENSIONS]
FACT_KEY = ID_COLS + ["resale_price"]


def _entries(spark: SparkSession, star_dir: str) -> DataFrame:
    """Every merged version of every record."""
    entries = read_if_present(spark.read.schema(RECORDS).parquet, f"{star_dir}/records")
    return spark.createDataFrame([], RECORDS) if entries is None else entries


def _current(entries: DataFrame, wanted: DataFrame) -> DataFrame:
    """The newest entry of each record whose ``record_id`` is in ``wanted``."""
    newest = F.max(F.struct("received_at", "transaction_id", "time_id")).alias("newest")
    found = entries.join(wanted.select("record_id"), "record_id", "left_semi")
    return found.groupBy("record_id").agg(newest).select("record_id", "newest.*")


def _rows_in_use(entries: DataFrame, old_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Those of ``old_rows`` (by ``transaction_id``) that a record outside ``changes`` still points at."""
    pointing = entries.join(old_rows, "transaction_id", "left_semi").select("record_id").distinct()
    others = pointing.join(changes, "record_id", "left_anti")
    return _current(entries, others).join(old_rows, "transaction_id", "left_semi").select("transaction_id").distinct()


def _free_ids(spark: SparkSession, star_dir: str) -> tuple[DataFrame, int]:
    """Ids that removed rows left free, and the number of the next turn of notes about them."""
    notes = read_if_present(spark.read.schema(FREE_IDS).parquet, f"{star_dir}/free_ids")
    if notes is None:
        return spark.createDataFrame([], FREE_IDS).select("transaction_id"), 1
    last = notes.groupBy("transaction_id").agg(F.max(F.struct("turn", "free")).alias("last"))
    return last.where("last.free").select("transaction_id"), (notes.agg(F.max("turn")).first()[0] or 0) + 1


def _history_top(spark: SparkSession, star_dir: str, fact: DataFrame) -> int:
    """Largest transaction id built from the history, recorded at the first merge."""
    path = f"{star_dir}/history_top"
    if read_if_present(spark.read.schema(HISTORY_TOP).parquet, path) is None:
        top = fact.agg(F.coalesce(F.max("transaction_id"), F.lit(0)).cast("long").alias("history_top"))
        top.write.parquet(path)
    return spark.read.schema(HISTORY_TOP).parquet(path).first()["history_top"]


def _fact_top(spark: SparkSession, star_dir: str, fact: DataFrame) -> int:
    """Largest transaction id, kept beside the star so merges need not scan the fact."""
    tops = read_if_present(spark.read.schema(FACT_TOP).parquet, f"{star_dir}/fact_top")
    found = tops.agg(F.max("fact_top")).first()[0] if tops is not None else None
    return fact.agg(F.coalesce(F.max("transaction_id"), F.lit(0))).first()[0] if found is None else found


def _append_members(star: dict[str, DataFrame], keyed: DataFrame, star_dir: str) -> DataFrame:
    """Append new dimension members and fill in the ids of ``keyed`` rows."""
    resolved = keyed
    for name, (id_col, cols) in DIMENSIONS.items():
        fresh = keyed.where(F.col(id_col).isNull()).select(*cols).distinct()
        top = star[name].agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top"))
        numbered = (
            dense_ids(fresh, id_col, cols)
            .join(F.broadcast(top))
            .withColumn(id_col, F.col(id_col) + F.col("_top"))
            .drop("_top")
        )
        members = materialize(finish_dimension(numbered, name), f"feed-merge-{name}")
        if members.count():
            write_star_table(members, f"{star_dir}/{name}", mode="append")
        resolved = null_safe_join(
            resolved, members.select(F.col(id_col).alias("_new"), *cols), cols, "left"
        ).withColumn(id_col, F.coalesce(F.col(id_col), F.col("_new"))).drop("_new")
    return resolved


def merge_feed_delivery(spark: SparkSession, star_dir: str, delivery: DataFrame) -> dict[str, int]:
    """Merge one delivery of feed rows into the star at ``star_dir`` (see module docs)."""
    star = read_star(spark, star_dir)
    entries = _entries(spark, star_dir)
    history_top = _history_top(spark, star_dir, star["resale"])

    incoming = materialize(
        current_feed_versions(delivery).select("record_id", "received_at", *SALE_COLUMNS), "feed-merge-incoming"
    )
    known = _current(entries, incoming).select(
        "record_id",
        F.col("received_at").alias("_known_at"),
        F.col("transaction_id").alias("_old_tid"),
        F.col("time_id").alias("_old_time"),
    )
    changes = incoming.join(known, "record_id", "left").where(
        F.col("_known_at").isNull() | (F.col("received_at") > F.col("_known_at"))
    )
    changes = materialize(changes.drop("_known_at"), "feed-merge-changes")
    if changes.count() == 0:
        return {"changes": 0}

    keyed = changes
    for name, (id_col, cols) in DIMENSIONS.items():
        keyed = null_safe_join(keyed, star[name].select(id_col, *cols), cols, "left")
    # Stored before new members are looked for, which reads these rows once for each dimension.
    keyed = _append_members(star, materialize(keyed, "feed-merge-members"), star_dir)
    # Ids and price stand for the whole sale from here on.
    keyed = materialize(
        keyed.select("record_id", "received_at", "_old_tid", "_old_time", *FACT_KEY), "feed-merge-keyed"
    )

    # Only the month folders of incoming sales and of the rows they supersede are
    # read or rewritten. Their ids are at most one per time member, a bounded list.
    months = sorted(
        {r[0] for r in keyed.select("time_id").union(keyed.select("_old_time")).distinct().collect() if r[0] is not None}
    )
    fact_slice = star["resale"].where(F.col(FACT_PARTITION).isin(months))

    # Sales already in the fact, found by joining the month slice with the incoming keys.
    present = null_safe_join(
        fact_slice.select("transaction_id", *FACT_KEY),
        keyed.select(*FACT_KEY).distinct(),
        FACT_KEY,
        "inner",
    ).withColumnRenamed("transaction_id", "_present_tid")
    keyed = null_safe_join(keyed, present, FACT_KEY, "left")

    # Old rows of the feed that nothing points at after this delivery.
    keyed = materialize(keyed, "feed-merge-present")
    left = keyed.where(F.col("_old_tid") > history_top).select(F.col("_old_tid").alias("transaction_id")).distinct()
    still_used = keyed.where(F.col("_present_tid").isNotNull()).select(
        F.col("_present_tid").alias("transaction_id")
    )
    old = materialize(
        left.join(still_used, "transaction_id", "left_anti")
        .join(_rows_in_use(entries, left, changes), "transaction_id", "left_anti")
        .select(F.col("transaction_id").alias("_free_tid")),
        "feed-merge-old",
    )
    # A free old row is taken over by one record superseding it whose new sale
    # is not present: the record with the smallest id both among the records
    # leaving that row and among the records bringing that sale. Both minima
    # are aggregations, so no sale or row gathers its records in one task.
    movers = keyed.where(F.col("_present_tid").isNull() & F.col("_old_tid").isNotNull())
    first_per_sale = movers.groupBy(*FACT_KEY).agg(F.min("record_id").alias("_first_for_sale"))
    first_per_old = movers.groupBy("_old_tid").agg(F.min("record_id").alias("_first_for_old"))
    takers = (
        null_safe_join(movers, first_per_sale, FACT_KEY, "inner")
        .join(first_per_old, "_old_tid")
        .where((F.col("record_id") == F.col("_first_for_sale")) & (F.col("record_id") == F.col("_first_for_old")))
        .join(old, F.col("_old_tid") == F.col("_free_tid"))
        .select(*FACT_KEY, F.col("_free_tid").alias("_reused_tid"))
    )
    takers = materialize(takers, "feed-merge-takers")
    keyed = null_safe_join(keyed, takers, FACT_KEY, "left")
    new_sales = keyed.where(F.col("_present_tid").isNull() & F.col("_reused_tid").isNull())
    appended_sales = new_sales.select(*FACT_KEY).distinct()
    # An earlier attempt of this delivery that stopped half way may have left
    # larger ids in this slice than the recorded one; ids it skipped are free.
    fact_top = _fact_top(spark, star_dir, star["resale"])
    top = max(fact_top, fact_slice.agg(F.max("transaction_id")).first()[0] or 0)
    noted, turn = _free_ids(spark, star_dir)
    freed = old.join(takers.select(F.col("_reused_tid").alias("_free_tid")), "_free_tid", "left_anti")
    free = (
        noted.union(freed)
        .union(spark.range(fact_top + 1, top + 1).toDF("transaction_id"))
        .distinct()
        .join(still_used, "transaction_id", "left_anti")
    )
    free = materialize(dense_ids(free, "_n", ["transaction_id"]), "feed-merge-free")
    n_free = free.count()
    appended = materialize(
        dense_ids(appended_sales, "_n", FACT_KEY)
        .join(free, "_n", "left")
        .select(F.coalesce("transaction_id", F.col("_n") + F.lit(top - n_free)).alias("transaction_id"), *FACT_KEY),
        "feed-merge-appended",
    )
    keyed = null_safe_join(keyed, appended.withColumnRenamed("transaction_id", "_new_tid"), FACT_KEY, "left")
    final = materialize(
        keyed.select(
            "record_id",
            "received_at",
            F.coalesce("_present_tid", "_reused_tid", "_new_tid").alias("transaction_id"),
            *FACT_KEY,
        ),
        "feed-merge-final",
    )

    # A stop between two months can leave a moved row in its old month as well.
    moved = keyed.where(F.col("_old_tid").isNotNull()).select(F.col("_old_tid").alias("transaction_id"), "_old_time")
    doubled = moved.join(
        keyed.select(F.col("_present_tid").alias("transaction_id"), F.col("time_id").alias("_now")).distinct(), "transaction_id"
    ).where(F.col("_old_time") != F.col("_now"))
    n_touched = old.union(doubled.select("transaction_id")).distinct().count()
    if n_touched:
        rows = final.select(*FACT_COLUMNS).distinct()
        staged = materialize(
            fact_slice.join(rows.select("transaction_id").union(old), "transaction_id", "left_anti")
            .select(*FACT_COLUMNS)
            .unionByName(rows),
            "feed-merge-fact",
        )
        kept_months = {r[0] for r in staged.select(FACT_PARTITION).distinct().collect()}
        # A month that lost its last row is emptied on its own, since the overwrite
        # below replaces only months with rows. Doing it first lets a rerun put
        # back whatever a stop in between leaves out.
        for month in set(months) - kept_months:
            no_rows = staged.drop(FACT_PARTITION).limit(0)
            no_rows.write.mode("overwrite").options(**CSV_EXACT_WRITE).csv(f"{star_dir}/resale/{FACT_PARTITION}={month}")
        overwrite_fact_months(staged, f"{star_dir}/resale")
    elif appended.count():
        write_star_table(appended.select(*FACT_COLUMNS), f"{star_dir}/resale", mode="append")
    # Taken from all rows of this delivery, so that a rerun also records ids given before a stop.
    used = final.select("transaction_id").distinct()
    newly_free = free.select("transaction_id").join(noted.union(used), "transaction_id", "left_anti")
    notes = newly_free.withColumn("free", F.lit(True)).union(
        noted.join(used, "transaction_id", "left_semi").withColumn("free", F.lit(False))
    )
    notes = notes.select("transaction_id", F.lit(turn).cast("long").alias("turn"), "free")
    notes.write.mode("append").parquet(f"{star_dir}/free_ids")
    final.agg(F.max("transaction_id").alias("fact_top")).write.mode("append").parquet(f"{star_dir}/fact_top")
    final.select(*RECORDS.fieldNames()).write.mode("append").parquet(f"{star_dir}/records")
    return {"changes": changes.count(), "rewritten_rows": n_touched, "appended_rows": appended.count()}


def start_star_merge_stream(
    spark: SparkSession,
    source_dir: str,
    star_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge feed files landing in ``source_dir`` into the star, one micro-batch per step.

    Progress is kept in ``checkpoint_dir``; a micro-batch replayed after a
    restart finds its versions already recorded and changes nothing.
    """
    stream = feed_stream(spark, source_dir, file_glob, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, epoch: merge_feed_delivery(spark, star_dir, df)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def resale_star_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star from the history, merge the whole feed as one delivery, return the fact."""
    star_dir = fresh_dir(spark, "star")
    write_star(spark, read_table(spark, tables_dir, "resale_raw"), star_dir)
    merge_feed_delivery(spark, star_dir, read_table(spark, tables_dir, "resale_feed"))
    return read_star(spark, star_dir)["resale"]


def resale_star_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star from the history, stream the feed into it delivery by delivery, return the fact.

    The feed, one file or a folder of them, is read as a stream; every micro-batch is one merge step
    with the record map, so corrections arriving later replace their rows.
    """
    work = fresh_dir(spark, "star-stream")
    star_dir = f"{work}/star"
    write_star(spark, read_table(spark, tables_dir, "resale_raw"), star_dir)
    query = start_star_merge_stream(spark, stream_path(tables_dir, "resale_feed"), star_dir, f"{work}/checkpoint")
    query.awaitTermination()
    return read_star(spark, star_dir)["resale"]
