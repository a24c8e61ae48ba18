"""Jobs that apply the text operators to whole tables.

Each takes the session and the folder of input tables. Nothing is sampled or
cut short unless a model's documented fit bound says so.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_pair, decontamination, language, mixing, near_duplicates, quality_classifier, quality_rules, repeated_chunks, repeated_strings, sharding, warc
from tessera.llm.joins import broadcast_if_small
from tessera.session import fresh_dir
from tessera.sources.tables import table_path


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of each key, from the checksum of its text form."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def ranks_file(folder: str | None = None) -> bytes:
    """The byte-level vocabulary's rank file in a folder, by default that in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def near_duplicates_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of near duplicates, with its numbers of links and of copies."""
    return near_duplicates.similarity_classes(_read(spark, tables, "documents"))


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that occur elsewhere."""
    cut = repeated_strings.remove_repeated_strings(_read(spark, tables, "documents"))
    bounds = F.col("removed")
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), (F.size(bounds) / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document without passages that a document before it holds."""
    docs = _read(spark, tables, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    cut, left = repeated_chunks.remove_repeated_chunks(docs), F.coalesce("text", F.lit(""))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length(left)).alias("n_removed"), (F.size("removed_spans") / 2).cast("long").alias("n_spans"), F.sha2(left, 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document lies inside benchmark passages, and whether that contaminates it."""
    docs = _read(spark, tables, "documents").select("doc_id", "text")
    marked = decontamination.mark_contamination(docs, _read(spark, tables, "benchmark"))
    items = F.col("item_ids")
    return marked.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Spread all documents over 24 shards of equal row counts, in a reproducible random order."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, tables, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(docs, 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number")


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages with single-record access, then list what the archives hold."""
    pages = _read(spark, tables, "pages")
    streams, archives = fresh_dir(spark, "warc-streams"), fresh_dir(spark, "warc")
    warc.write_streams(warc.page_records(pages), streams)
    warc.normalise(spark, streams, archives)
    kind = pages.schema["page_id"].dataType
    records = warc.read_archives(spark, archives)
    return records.withColumn("page_id", F.col("page_id").cast(kind)).withColumn("refers_to", F.col("refers_to").cast(kind))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language with a model that never sees one fold of three."""
    docs = _read(spark, tables, "documents").select("doc_id", "text", "lang", (_fold("doc_id", 3) == 1).alias("held_out"))
    model = language.fit_languages(docs.where(~F.col("held_out")))
    return language.identify_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document by fixed rules and by rules learned from the quality labels."""
    judged = quality_rules.judge_quality(_read(spark, tables, "documents"), _read(spark, tables, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's quality with a model that never sees one fold of four."""
    docs = _read(spark, tables, "documents").select("doc_id", "text")
    labels = _read(spark, tables, "labels").where(_fold("doc_id", 4) != 2).select("doc_id", "quality")
    model = quality_classifier.fit_quality(docs.join(broadcast_if_small(labels), "doc_id"))
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document to tokens and back; digests show both results."""
    return byte_pair.round_trip_digests(_read(spark, tables, "documents"), ranks_file())


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix the sources of all documents by weights 5, 2 and 1 in turn, repeating none more than three times."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    docs = _read(spark, tables, "documents").select("doc_id", "source", words.cast("long").alias("size"))
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs, [5.0, 2.0, 1.0]), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
