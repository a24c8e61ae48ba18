"""The feed stream: current state and monthly revenue survive any batch cut and restarts."""

import datetime as dt

from tessera.sources.schemas import RESALE_FEED
from tessera.streaming import feed

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _sale(month, price):
    return (month, "LARKSPUR", "3 ROOM", "9", "IVY CL", "01 TO 03", 70.0, "MODEL A", 2000, "75 years", price)


# Deliveries of a made-up feed, one list per weekly file.
DELIVERIES = [
    [(1, 1, T0, *_sale("2024-06", 400000.0)), (2, 1, T0, *_sale("2024-07", 500000.0)),
     (2, 1, T0, *_sale("2024-07", 500000.0))],  # exact repeat
    [(1, 2, T0 + dt.timedelta(days=7), *_sale("2024-06", 410000.0)),  # correction
     (3, 2, T0 + dt.timedelta(days=7), *_sale("2023-11", 300000.0))],  # eight months late
    [(2, 3, T0 + dt.timedelta(days=14), *_sale("2024-07", 500000.0)),  # replay
     (4, 3, T0 + dt.timedelta(days=14), *_sale("2019/07", None)),  # unparsable month
     (5, 3, T0 + dt.timedelta(days=14), *_sale("2024-7", None))],  # no price
]


def _land(spark, folder, deliveries):
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, RESALE_FEED).coalesce(1).write.mode("overwrite").parquet(f"{folder}/week={i:02d}")


def _expected_current():
    latest = {}
    for rows in DELIVERIES:
        for r in rows:
            if r[0] not in latest or r[2] >= latest[r[0]][2]:
                latest[r[0]] = r
    return latest


def _current(spark, out):
    return {r.record_id: (r.record_id, r.batch_id, r.received_at.replace(tzinfo=dt.timezone.utc), *tuple(r)[3:])
            for r in feed.read_current(spark, out).collect()}


def _monthly(spark, out):
    return sorted(tuple(r) for r in feed.read_monthly(spark, out).collect())


EXPECTED_MONTHLY = sorted([(2024, 6, 1, 410000.0), (2024, 7, 2, 500000.0), (2023, 11, 1, 300000.0)])


def _run(spark, source, out, checkpoint, max_files=None):
    q = feed.start_feed_ingest(spark, source, out, checkpoint, max_files_per_trigger=max_files)
    q.awaitTermination()


def test_one_batch_and_file_per_batch_agree(spark, scratch):
    source = f"{scratch}/landing"
    _land(spark, source, DELIVERIES)
    _run(spark, source, f"{scratch}/a", f"{scratch}/ck_a")
    _run(spark, source, f"{scratch}/b", f"{scratch}/ck_b", max_files=1)
    expected = _expected_current()
    assert _current(spark, f"{scratch}/a") == expected
    assert _current(spark, f"{scratch}/b") == expected
    assert _monthly(spark, f"{scratch}/a") == EXPECTED_MONTHLY
    assert _monthly(spark, f"{scratch}/b") == EXPECTED_MONTHLY


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, scratch):
    source = f"{scratch}/landing"
    _land(spark, source, DELIVERIES[:1])
    _run(spark, source, f"{scratch}/out", f"{scratch}/ck")
    _land(spark, source, DELIVERIES)  # later deliveries arrive while the job is stopped
    _run(spark, source, f"{scratch}/out", f"{scratch}/ck")
    _run(spark, source, f"{scratch}/out", f"{scratch}/ck")  # nothing new: state unchanged
    assert _current(spark, f"{scratch}/out") == _expected_current()
    assert _monthly(spark, f"{scratch}/out") == EXPECTED_MONTHLY


def test_a_delivery_writes_only_its_own_records(spark, scratch):
    source = f"{scratch}/landing"
    _land(spark, source, DELIVERIES[:1])
    _run(spark, source, f"{scratch}/out", f"{scratch}/ck")
    before = set(spark.read.parquet(f"{scratch}/out/versions").inputFiles())
    _land(spark, source, DELIVERIES[:2])
    _run(spark, source, f"{scratch}/out", f"{scratch}/ck")
    after = set(spark.read.parquet(f"{scratch}/out/versions").inputFiles())
    assert before < after
    added = {r.record_id for r in spark.read.parquet(*(after - before)).collect()}
    assert {1, 3} <= added <= {1, 2, 3}


def test_batch_audit_counts(spark):
    rows = [r for d in DELIVERIES for r in d]
    audit = {r.batch_id: tuple(r)[1:] for r in feed.batch_audit(spark.createDataFrame(rows, RESALE_FEED)).collect()}
    # rows, exact_repeats, replays, corrections, late_sales, bad_months
    assert audit[1] == (3, 1, 0, 0, 0, 0)
    assert audit[2] == (2, 0, 0, 1, 1, 0)
    assert audit[3] == (3, 0, 1, 0, 0, 1)


def test_jobs_read_only_the_feed_table(spark, scratch):
    for name in ("resale_feed.parquet", "resale_feed.parquet.bak"):
        rows = DELIVERIES[0] if name.endswith("parquet") else DELIVERIES[1]
        spark.createDataFrame(rows, RESALE_FEED).write.parquet(f"{scratch}/{name}")
    assert {r.record_id: r.resale_price for r in feed.resale_feed_stream_ingest(spark, scratch).collect()} == {1: 400000.0, 2: 500000.0}
