"""Uploaded files join the history without repeating a sale."""

import pytest
from oracle import assert_matches_sql
from sales import PLAIN, sale, sales_table

from tessera.plans import upload_merge
from tessera.plans.standardise import standardise_sales


def csv_line(**changes) -> str:
    return ",".join("" if value is None else str(value) for value in (PLAIN | changes).values())


def uploaded(spark, *lines: tuple[str, str]):
    return spark.createDataFrame([(name, i, text) for i, (name, text) in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_only_unknown_sales_are_added_once(spark, scratch):
    history = f"{scratch}/history"
    standardise_sales(sales_table(spark, [sale(), sale(block=None)])).write.parquet(history)
    lines = uploaded(
        spark,
        ("b.csv", csv_line(town=" elmstead ")),  # known in another spelling
        ("b.csv", csv_line(block=None)),  # known, with a missing block
        ("b.csv", csv_line(town="Oakhaven")),
        ("a.csv", csv_line(town="OAKHAVEN", month="2020/1")),
        ("B.csv", csv_line(town="oakhaven", street_name=None)),
        ("a.csv", csv_line(resale_price="dear")),
        ("a.csv", ""),
    )
    added = upload_merge.merge_uploads(spark, lines, history, f"{scratch}/first")
    assert {(r.town, r.street_name, r.first_file) for r in added.collect()} == {("OAKHAVEN", "ELM ST", "a.csv"), ("OAKHAVEN", None, "B.csv")}
    rejected = spark.read.parquet(f"{scratch}/first/quarantine").collect()
    assert [(r.file_name, r.line_no, r.line, r.reason) for r in rejected] == [("a.csv", 5, csv_line(resale_price="dear"), "bad_number")]
    merged = sorted(map(repr, upload_merge.read_history(spark, history).collect()))
    assert len(merged) == 4

    assert upload_merge.merge_uploads(spark, lines, history, f"{scratch}/second").isEmpty()
    later = uploaded(spark, ("0.csv", csv_line(town="Oakhaven")))
    assert upload_merge.merge_uploads(spark, later, history, f"{scratch}/third").isEmpty()
    assert sorted(map(repr, upload_merge.read_history(spark, history).collect())) == merged


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_matches_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_matches_sql(upload_merge.resale_upload_merge(spark, folder), folder, upload_merge.RESALE_UPLOAD_MERGE_SQL)
