"""Column parsers and bands on hand-written values, odd spellings included."""

from pyspark.sql import functions as F

from tessera.functions import parsing as P


def _apply(spark, values, dtype, *exprs):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [tuple(r) for r in df.select(*exprs).collect()]


def test_remaining_lease_months_and_lease_status(spark):
    values = ["61 years 04 months", "62 years 01 month", "70 years", "90 years", "11 months", "70", "n/a", "", None,
              "  62 years", "Years 5", "1 year", "61 Years 04 Months"]
    got = _apply(spark, values, "string", P.remaining_lease_months("x"), P.lease_status("x"))
    months = [g[0] for g in got]
    bands = [g[1][0] for g in got]
    assert months == [736, 745, 840, 1080, 11, 0, 0, 0, 0, 744, 0, 12, 0]
    assert bands == ["3", "3", "2", "1", "4", "2", "4", "4", "4", "4", "4", "4", "3"]


def test_storey_midpoint_and_floor_bands(spark):
    values = ["01 TO 03", "10 TO 12", "13 TO 15", "04 to 06", "8", None, "07 TO 09 TO 11", " 04 TO 06 "]
    got = _apply(spark, values, "string", P.storey_avg("x"), P.floor_group("x"), P.storey_band("x"))
    assert [g[0] for g in got] == [2.0, 11.0, 14.0, None, None, None, 8.0, 5.0]
    assert [g[1] for g in got] == ["Low Floor", "Mid Floor", "High Floor", "High Floor", "High Floor", "High Floor",
                                   "High Floor", "High Floor"]
    assert [g[2] for g in got] == ["low", "mid", "mid", "high", "high", None, "high", "high"]


def test_month_parts(spark):
    values = ["2019-07", "2019-7", "2019/07", "2019-13", "2019-00", "2019-07 ", "2019-07\n", "19-07", None, "2024-06"]
    got = _apply(spark, values, "string", P.month_year("x"), P.month_number("x"),
                 P.quarter_of(P.month_number("x")))
    assert got == [(2019, 7, 3), (2019, 7, 3), (None, None, None), (None, None, None), (None, None, None),
                   (None, None, None), (None, None, None), (None, None, None), (None, None, None), (2024, 6, 2)]


def test_area_bands_include_null_in_last_band(spark):
    got = _apply(spark, [69.9, 70.0, 79.5, 80.0, 90.0, None], "double", P.area_group("x"))
    assert [g[0] for g in got] == ["< 70 sqm", "70-79 sqm", "70-79 sqm", "80-89 sqm", ">= 90 sqm", ">= 90 sqm"]


def test_price_per_sqm_guards_zero_and_null(spark):
    df = spark.createDataFrame([(100.0, 4.0), (100.0, 0.0), (None, 4.0), (100.0, None)], "p double, a double")
    assert [r[0] for r in df.select(P.price_per_sqm("p", "a")).collect()] == [25.0, None, None, None]


def test_utc_month_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-07-31T23:30:00Z",)], "t string").select(F.to_timestamp("t").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Singapore")
    try:
        got = df.select(P.utc_month_start("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(got) == "2024-07-01"


def test_usual_and_unusual_texts_are_read_alike(spark):
    leases = {"61 years 04 months": 736, "62 years 01 month": 745, "70 years": 840, "61 years 4 months": 736, "61 years\n": 732,
              " 61 years 04 months": 736, "61 years 04 months ": 736, "100 years": 1200, "5 months": 5, "61": 0, None: 0}
    storeys = {"10 TO 12": 11.0, "10 TO 12\n": 11.0, "1 TO 3": 2.0, "10 TO 12 TO 20": 11.0, "10 to 12": None, "10": None, None: None}
    months = {"2019-07": 7, "2019-7": 7, "2019-07\n": None, "2019-13": None, "2019/07": None, "219-07": None, None: None}
    for texts, read in ((leases, P.remaining_lease_months), (storeys, P.storey_avg), (months, P.month_number)):
        table = spark.createDataFrame([(t,) for t in texts], "t string")
        assert {r.t: r.v for r in table.select("t", read("t").alias("v")).collect()} == texts
