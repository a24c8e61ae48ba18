"""The command-line runner covers the same jobs and runs one end to end."""

from tessera import jobs


def test_runner_writes_a_job_result(spark, sf0001, scratch):
    assert "town_market_share" in jobs.JOBS and len(jobs.JOBS) >= 60
    assert jobs.main(["town_liquidity", sf0001, "--out", f"{scratch}/out"]) == 0
    out = spark.read.parquet(f"{scratch}/out")
    assert out.columns == ["town", "transaction_count"] and out.count() > 0
