"""Raw sales load from headed CSV files by their column names."""

import pytest

from sales import sale, sales_table
from tessera.sources.sales_files import load_headed_csv
from tessera.sources.schemas import SALE_COLUMNS
from tessera.sources.tables import CSV_EXACT_WRITE


def write_file(folder, name, header, *records):
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join([header, *records]) + "\n")


def test_files_with_other_column_orders_load_exactly(spark, scratch):
    rows = [
        sale(street_name='QUAY "A", 2', town=" Elmstead "),
        sale(street_name="TWO\nLINES", block="", flat_model=None),
        sale(street_name="CR\r\nLF", resale_price=float("nan"), lease_commence_date=None),
        sale(street_name="ÉTOILE\\", floor_area_sqm=0.1),
    ]
    df = sales_table(spark, rows + rows[:1])
    df.limit(2).coalesce(1).write.mode("append").options(**CSV_EXACT_WRITE).csv(f"{scratch}/up")
    rest = df.exceptAll(df.limit(2)).select(*reversed(SALE_COLUMNS))
    rest.coalesce(1).write.mode("append").options(**CSV_EXACT_WRITE).csv(f"{scratch}/up")
    loaded = load_headed_csv(spark, f"{scratch}/up")
    assert loaded.schema == df.schema
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, df.collect()))


def test_header_names_are_compared_exactly_and_further_columns_left_out(spark, scratch):
    header = "﻿Town," + ",".join(SALE_COLUMNS)
    write_file(scratch, "a.csv", header, "other," + ",".join(["2020-01", "ELM", '""', "", "S", "R", "70.5", "M", "1990", "L", "5"]))
    (row,) = load_headed_csv(spark, scratch).collect()
    assert (row.town, row.flat_type, row.block, row.floor_area_sqm, row.resale_price) == ("ELM", "", None, 70.5, 5.0)


def test_all_missing_columns_of_all_files_are_named(spark, scratch):
    write_file(scratch, "good.csv", ",".join(SALE_COLUMNS))
    write_file(scratch, "one.csv", ",".join(c for c in SALE_COLUMNS if c not in ("town", "block")), "x")
    write_file(scratch, "two.csv", ",".join([*SALE_COLUMNS[1:], "MONTH", "town"]), "x")
    with pytest.raises(ValueError) as error:
        load_headed_csv(spark, scratch)
    message = str(error.value)
    assert "one.csv lacks the columns town, block" in message
    assert "two.csv lacks the columns month" in message and "two.csv repeats the columns town" in message
    assert "good.csv" not in message


def test_values_of_the_wrong_type_fail(spark, scratch):
    write_file(scratch, "a.csv", ",".join(SALE_COLUMNS), ",".join(["x"] * len(SALE_COLUMNS)))
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        load_headed_csv(spark, scratch).collect()


def test_files_without_records_give_an_empty_table(spark, scratch):
    write_file(scratch, "a.csv", ",".join(SALE_COLUMNS))
    open(f"{scratch}/nothing.csv", "w").close()
    assert load_headed_csv(spark, scratch).collect() == []
