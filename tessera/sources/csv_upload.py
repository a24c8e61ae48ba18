"""Typed ingestion of uploaded resale CSV files, delivered one text line per row.

Each line is split by CSV rules (comma separator, double-quote quoting,
doubled quotes inside quotes) with one regular expression evaluated in the
JVM, so lines from any number of files are parsed in parallel with no Python
in the loop and no schema inference. Lines that cannot become a typed sale are
quarantined with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.schemas import SALE_COLUMNS

HEADER = ",".join(SALE_COLUMNS)

# One CSV field after its comma: a quoted field with doubled quotes inside, or unquoted text.
# The line gets a comma in front. Possessive repeats keep long fields from deep recursion.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
# Plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

NUMERIC_DOUBLE = ["floor_area_sqm", "resale_price"]
NUMERIC_INT = ["lease_commence_date"]

REJECT_REASONS = ["blank", "header", "field_count", "bad_number"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields, typed values and a reject reason (NULL when good)."""
    bom = F.col("line")
    step = lines.withColumn(
        "_nobom", F.when(bom.startswith("\ufeff"), F.expr("substring(line, 2)")).otherwise(bom)
    ).withColumn(
        "_text",
        F.when(F.col("_nobom").endswith("\r"), F.expr("substring(_nobom, 1, length(_nobom) - 1)")).otherwise(
            F.col("_nobom")
        ),
    )
    step = step.withColumn("_raw_fields", F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(CSV_FIELD_PATTERN), 1))
    step = step.withColumn(
        "_fields",
        F.transform(
            "_raw_fields",
            lambda f: F.nullif(
                F.when(
                    f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                    F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
                ).otherwise(f),
                F.lit(""),
            ),
        ),
    )
    values = {c: F.get(F.col("_fields"), i) for i, c in enumerate(SALE_COLUMNS)}
    bad_number = F.lit(False)
    for c in NUMERIC_DOUBLE:
        bad_number = bad_number | (values[c].isNotNull() & ~values[c].rlike(DECIMAL_PATTERN))
    for c in NUMERIC_INT:
        bad_number = bad_number | (values[c].isNotNull() & ~values[c].rlike(INTEGER_PATTERN))
    # A number too large for its type is not a valid value either.
    bad_number = bad_number | (
        values["lease_commence_date"].isNotNull() & values["lease_commence_date"].try_cast("int").isNull()
    )
    reason = (
        F.when(F.col("_text") == "", "blank")
        .when(F.col("_text") == HEADER, "header")
        .when(F.size("_fields") != len(SALE_COLUMNS), "field_count")
        # Text after a closing quote belongs to no field.
        .when(F.array_join("_raw_fields", ",") != F.col("_text"), "field_count")
        .when(bad_number, "bad_number")
    )
    typed = []
    for c in SALE_COLUMNS:
        v = values[c]
        if c in NUMERIC_DOUBLE:
            v = v.try_cast("double")
        elif c in NUMERIC_INT:
            v = v.try_cast("int")
        typed.append(v.alias(c))
    return step.select("file_name", "line_no", "line", reason.alias("reason"), *typed)


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed sales of the lines that passed validation."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *SALE_COLUMNS)


SKIPPED = ["blank", "header"]


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that hold a sale but a faulty one: file_name, line_no, line and reason.

    Blank lines and headers hold none; they are skipped, and only counted in the summary.
    """
    return parsed.where(F.col("reason").isNotNull() & ~F.col("reason").isin(SKIPPED)).select("file_name", "line_no", "line", "reason")


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Number of skipped or quarantined lines per reason."""
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).cast("long").alias("lines"))
        .orderBy("reason")
    )


def ingest(parsed: DataFrame, out_dir: str) -> dict[str, str]:
    """Write typed rows and the quarantine as Parquet tables, replacing earlier output.

    The parse runs once: it is written to a staging table first and both
    outputs are split from it, so a rerun overwrites rather than appends.
    """
    staging = f"{out_dir}/_parsed"
    parsed.write.mode("overwrite").parquet(staging)
    spark = parsed.sparkSession
    staged = spark.read.parquet(staging)
    rows_path, quarantine_path = f"{out_dir}/sales", f"{out_dir}/quarantine"
    good_rows(staged).write.mode("overwrite").parquet(rows_path)
    quarantine(staged).write.mode("overwrite").parquet(quarantine_path)
    return {"sales": rows_path, "quarantine": quarantine_path}
