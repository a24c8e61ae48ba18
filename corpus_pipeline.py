"""Prepare a text corpus: identify languages, remove copies and test passages, and tokenize.

``STAGES`` lists the steps in order. Each takes the session, the documents and
the folder of input tables, works on everything the step before it kept, and
returns documents; the last one returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_pair, decontamination, language, near_duplicates, repeated_chunks
from tessera.llm.queries import ranks_file
from tessera.session import materialize
from tessera.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a language: texts without a letter. The others are labelled with their language.

    If no document is labelled, there is nothing to learn languages from, and the others stay unlabelled.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identified = language.identify_language(docs, model)
    return identified.where(F.col("lang_pred") != language.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents that nearly equal one another, keep that with the least id."""
    return near_duplicates.keep_first_of_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave each passage that several documents share in one of them."""
    cut = repeated_chunks.remove_repeated_chunks(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of, or more."""
    return decontamination.clean_documents(docs, spark.read.parquet(table_path(tables, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode every text, and check that the ids decode to the same bytes."""
    return byte_pair.encode_column(docs, ranks_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again by the next."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
