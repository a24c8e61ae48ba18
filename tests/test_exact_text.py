"""Text that uploads, streams and arithmetic must carry unharmed; all rows are made up for the tests."""

import csv

from pyspark.sql import functions as F

from tessera.functions.parsing import flat_age, remaining_lease_months, storey_avg
from tessera.sources.csv_upload import parse_lines
from tessera.sources.tables import CSV_EXACT_READ, CSV_EXACT_WRITE
from tessera.streaming.feed import resale_feed_stream_ingest

GOOD = '2020-01,TOWN,3 ROOM,1,"A, ""B"" ST",01 TO 03,60,Model A,1980,59 years,300000'


def test_upload_fields_agree_with_the_csv_module(spark):
    lines = [GOOD, GOOD.replace("2020-01", "", 1), GOOD.replace("A, ", "x" * 100_000)]
    frame = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    rows = parse_lines(frame).orderBy("line_no").collect()
    for row, line in zip(rows, csv.reader(lines)):
        assert row.reason is None and (row.month or "", row.town, row.street_name) == (line[0], line[1], line[4])


def test_malformed_upload_lines_are_rejected(spark):
    bad = [GOOD.replace(' ST"', ' ST"tail'), GOOD + "\r\r"]
    frame = spark.createDataFrame([("f", i, line) for i, line in enumerate(bad)], "file_name string, line_no long, line string")
    assert [r.reason for r in parse_lines(frame).orderBy("line_no").collect()] == ["field_count", "bad_number"]


def test_csv_files_keep_line_breaks(spark, scratch):
    rows = [("a\nb",), ("a\rb",), ("a\r\nb",), ('"q", ',), ("",), (None,), (" x ",)]
    spark.createDataFrame(rows, "t string").withColumn("n", F.lit(1)).write.options(**CSV_EXACT_WRITE).csv(f"{scratch}/t")
    back = spark.read.options(**CSV_EXACT_READ).schema("t string, n int").csv(f"{scratch}/t").collect()
    assert sorted((r.t for r in back), key=str) == sorted((t for t, in rows), key=str)


def test_huge_numbers_in_text_stop_nothing(spark):
    row = spark.range(1).select(remaining_lease_months(F.lit("200000000 years")), storey_avg(F.lit("2147483647 TO 2147483647")), flat_age(F.lit(2147483647), F.lit(-5))).first()
    assert tuple(row) == (0, 2147483647.0, None)


def test_feed_streams_from_a_folder_of_files(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/resale_feed.parquet").repartition(3).write.parquet(f"{scratch}/resale_feed.parquet")
    parts, file = (resale_feed_stream_ingest(spark, folder) for folder in (scratch, sf0001))
    assert parts.count() == file.count() > 0 and parts.exceptAll(file).isEmpty()
