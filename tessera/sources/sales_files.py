"""Loading raw sales from folders of headed CSV files, each read by its own header."""

from __future__ import annotations

import csv
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.schemas import RESALE_RAW
from tessera.sources.tables import CSV_EXACT_READ

HEADER_READERS = 16


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The column names in the first line of a CSV file, exactly as written (without a byte-order mark)."""
    line = spark.read.text(path).first()
    return next(csv.reader([line[0].removeprefix("﻿")]), []) if line else []


def load_headed_csv(spark: SparkSession, folder: str, schema: T.StructType = RESALE_RAW) -> DataFrame:
    """All records of the CSV files in ``folder``, with the columns and types of ``schema``.

    Columns are found by the names in each file's header, compared exactly, so
    files may order them differently or hold further ones, which are left out.
    An empty field without quotes is NULL, a quoted one is empty text, and all
    other text is kept as it is, line breaks included. Files of zero bytes
    hold nothing. Equal records stay repeated.

    Raises ``ValueError`` if any file lacks a column or has it twice, naming all
    such files and columns. A value that doesn't parse as its column's type
    fails the job that reads it.

    Files with one column order are read by one scan, however many they are.
    A quoted field may span lines, so each file is read by one task.
    """
    found = spark.read.format("binaryFile").load(folder).where(F.col("length") > 0).select("path")
    paths = sorted(row.path for row in found.collect())
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = dict(zip(paths, pool.map(lambda path: read_header(spark, path), paths)))

    problems = []
    by_header = defaultdict(list)
    for path, header in headers.items():
        times = Counter(header)
        lacking = [c for c in schema.fieldNames() if not times[c]]
        repeated = [c for c in schema.fieldNames() if times[c] > 1]
        if lacking:
            problems.append(f"{path} lacks the columns {', '.join(lacking)}")
        if repeated:
            problems.append(f"{path} repeats the columns {', '.join(repeated)}")
        by_header[tuple(header)].append(path)
    if problems:
        raise ValueError("; ".join(problems))

    parts = []
    for header, files in by_header.items():
        # Places, not names, identify the fields: names may differ in case only.
        types = [schema[name].dataType if name in schema.fieldNames() else T.StringType() for name in header]
        fields = T.StructType([T.StructField(f"field_{i}", kind) for i, kind in enumerate(types)])
        rows = spark.read.options(**CSV_EXACT_READ, mode="FAILFAST").schema(fields).csv(files)
        parts.append(rows.select(*[F.col(f"field_{header.index(name)}").alias(name) for name in schema.fieldNames()]))
    return reduce(DataFrame.unionAll, parts, spark.createDataFrame([], schema)) if len(parts) != 1 else parts[0]
