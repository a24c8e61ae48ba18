"""Sales in one spelling, each kept once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.functions.spelling import lower_text, month_text, upper_text
from tessera.operators.dedupe import distinct_stored_rows
from tessera.session import fresh_dir, materialize
from tessera.sources.schemas import RESALE_RAW, SALE_FIELDS
from tessera.sources.tables import read_table

SPELLING = {"month": month_text, "remaining_lease": lower_text}


def unify_spelling(sales: DataFrame, *other: str) -> DataFrame:
    """Every sale with its text written one way (see ``standardise_sales``), and the ``other`` columns as they are."""
    unified = [
        (SPELLING.get(f.name, upper_text)(f.name) if isinstance(f.dataType, T.StringType) else sales[f.name]).alias(f.name)
        for f in SALE_FIELDS
    ]
    return sales.select(*unified, *other)


def standardise_sales(raw: DataFrame) -> DataFrame:
    """One row per sale, its text written one way.

    White space is single and never at an end, months are ``yyyy-MM`` (NULL if
    they can't be read), remaining leases are in lower case and all other text is
    in upper case; text without content is NULL. Rows then equal, NULL equal to
    NULL, are one sale. Doing it again changes nothing. The respelled sales are
    written once, so that copies can be found by their hashes.
    """
    return distinct_stored_rows(materialize(unify_spelling(raw), "respelled-sales"))


def write_standardised(raw: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by the standardised sales and return it as written."""
    standardise_sales(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.schema(RESALE_RAW).parquet(path)


def sales_standardise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history's sales in one spelling and return them."""
    return write_standardised(read_table(spark, tables_dir, "resale_raw"), f"{fresh_dir(spark, 'standardised')}/sales")


# The same in DuckDB SQL, for testing. Its upper() maps single characters only, so texts with
# letters such as a sharp s are left to hand-written tests.
_WHITE = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _spaced(column: str) -> str:
    return f"NULLIF(TRIM(regexp_replace({column}, '{_WHITE}', ' ', 'g'), ' '), '')"


def _sql_text(field: T.StructField) -> str:
    spaced = _spaced(field.name)
    if field.name == "month":
        number = f"TRY_CAST(regexp_extract({spaced}, '^[0-9]{{4}}[-/]([0-9]{{1,2}})$', 1) AS INTEGER)"
        return f"CASE WHEN {number} BETWEEN 1 AND 12 THEN substr({spaced}, 1, 4) || '-' || lpad({number}::VARCHAR, 2, '0') END AS month"
    if field.name == "remaining_lease":
        return f"lower({spaced}) AS remaining_lease"
    return f"upper({spaced}) AS {field.name}" if isinstance(field.dataType, T.StringType) else field.name


UNIFIED_SQL = ", ".join(map(_sql_text, SALE_FIELDS))
SALES_STANDARDISE_SQL = f"SELECT DISTINCT {UNIFIED_SQL} FROM resale_raw"
