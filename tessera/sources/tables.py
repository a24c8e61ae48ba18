"""Reading the input tables and writing headed CSV outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tessera.sources.schemas import TABLES


# CSV options that keep text exactly: no trimming, RFC 4180 quoting with
# doubled quotes. NULL is written as an empty field and the empty string as
# "". Reading maps only the unquoted empty field to NULL (the parser reports
# it as the marker below), so "" comes back as the empty string.
CSV_EXACT_WRITE = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}
# Quoted text may hold line breaks, so a task reads a whole file; the writer
# bounds its rows. Tables without text are read with multiLine off.
CSV_EXACT_READ = {**CSV_EXACT_WRITE, "nullValue": "\u0000", "multiLine": True}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """A pattern for exactly this table, as one file or as a folder of files.

    A file stream can't take the path of a file itself, only a pattern that finds it.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known Parquet tables with its declared schema.

    Raises ``ValueError`` naming every declared column that the stored table lacks.
    """
    path = table_path(base_dir, name)
    stored = spark.read.parquet(path).columns
    missing = [c for c in TABLES[name].fieldNames() if c not in stored]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return spark.read.schema(TABLES[name]).parquet(path)


def read_if_present(read: Callable[[str], DataFrame], path: str) -> DataFrame | None:
    """What ``read`` finds at ``path``, or None if nothing was written there yet."""
    try:
        return read(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
