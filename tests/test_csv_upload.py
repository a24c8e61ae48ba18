"""CSV upload lines: quoting, byte-order marks, quarantine reasons."""

from pyspark.sql import functions as F

from tessera.sources import csv_upload as U
from tessera.sources.tables import read_table

HEADER = U.HEADER


def test_lines_parse_by_csv_rules(spark):
    lines = [
        "\ufeff" + HEADER,
        '2017-01,AMBERVALE,5 ROOM,331,"MEADOW, RD",01 TO 03,127.0,TERRACE,1987,69 years,437000\r',
        '2017-01,AMBERVALE,5 ROOM,,"say ""hi""",01 TO 03,,"",1987,,+437000.50',
        "",
        HEADER,
        "2017-01,AMBERVALE,5 ROOM,331,ST,01 TO 03,127.0,TERRACE,1987,69 years",
        '2017-01,AMBERVALE,5 ROOM,331,ST,01 TO 03,127.0,TERRACE,1987,69 years,"1,234,500"',
        "2017-01,AMBERVALE,5 ROOM,331,ST,01 TO 03,abc,TERRACE,1987,69 years,437000",
        "2017-01,AMBERVALE,5 ROOM,331,ST,01 TO 03,127,TERRACE,1987.5,69 years,NA",
        " 2017-01 ,A,B,C,D,E,1.,F,1,G,2",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line string")
    parsed = U.parse_lines(df)
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert reasons == {1: "header", 2: None, 3: None, 4: "blank", 5: "header", 6: "field_count", 7: "bad_number",
                       8: "bad_number", 9: "bad_number", 10: "bad_number"}
    good = {r.line_no: r for r in U.good_rows(parsed).collect()}
    assert good[2].street_name == "MEADOW, RD" and good[2].resale_price == 437000.0
    assert good[2].remaining_lease == "69 years"
    assert good[3].block is None and good[3].street_name == 'say "hi"' and good[3].floor_area_sqm is None
    assert good[3].flat_model is None and good[3].remaining_lease is None and good[3].resale_price == 437000.5
    assert {r.line_no for r in U.quarantine(parsed).collect()} == {6, 7, 8, 9, 10}
    summary = {r.reason: r.lines for r in U.reject_summary(parsed).collect()}
    assert summary == {"header": 2, "blank": 1, "field_count": 1, "bad_number": 4}


def test_every_line_is_a_row_or_a_reject(spark, sf001):
    lines = read_table(spark, sf001, "resale_csv_lines")
    parsed = U.parse_lines(lines)
    rejected = U.reject_summary(parsed).agg(F.sum("lines")).first()[0]
    assert U.good_rows(parsed).count() + rejected == lines.count()


def test_rerun_replaces_output(spark, sf0001, scratch):
    parsed = U.parse_lines(read_table(spark, sf0001, "resale_csv_lines"))
    first = U.ingest(parsed, scratch)
    n = spark.read.parquet(first["sales"]).count()
    U.ingest(parsed, scratch)
    assert spark.read.parquet(first["sales"]).count() == n
    q = spark.read.parquet(first["quarantine"])
    assert q.columns == ["file_name", "line_no", "line", "reason"]
