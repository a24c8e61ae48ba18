"""Identify a text's language in two steps: its family, then the language within it.

Every choice is made by one-versus-one linear support vector machines over
hashed byte trigrams of the lower-cased text. Splitting families first leaves
the closely related languages to machines that saw nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.linear_svm import fit_sigmoid, fit_svm
from tessera.llm.text_blocks import NORMAL, blocks, text_buffer
from tessera.llm.training_rows import sample_classes

#: Families of common ISO 639-1 codes; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "pa", "ur"),
}

#: Returned for texts without a letter.
UNDETERMINED = "und"

TRIGRAM_SLOTS = 1 << 14

#: Texts of each language that the machines are fitted on.
FIT_ROWS = 600


@dataclass(frozen=True)
class Choice:
    """Classes and, for each pair of them, weights, slope and shift of the first against the second."""

    classes: list[str]
    pairs: list[tuple[int, int, np.ndarray, float, float]]


@dataclass(frozen=True)
class LanguageModel:
    family: Choice
    languages: dict[str, Choice]


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def trigram_slots(data: np.ndarray) -> np.ndarray:
    """The slot of the trigram that starts at each byte; bytes outside words count as a space."""
    codes = np.append(NORMAL[data], np.zeros(2, np.uint8)).astype(np.uint32)
    spread = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return (spread ^ (spread >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(18)


def _trigram_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    slots, counts = np.unique(trigram_slots(np.frombuffer(text.encode(), np.uint8))[:-2], return_counts=True)
    return slots.astype(np.int64), counts / max(counts.sum(), 1)


def _fit_choice(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Choice:
    classes, pairs = sorted(set(labels.tolist())), []
    for a, b in combinations(range(len(classes)), 2):
        own = np.flatnonzero((labels == classes[a]) | (labels == classes[b]))
        sign = np.where(labels[own] == classes[a], 1, -1)
        weights = fit_svm(
            np.concatenate([rows[i][0] for i in own]), np.concatenate([rows[i][1] for i in own]) * 30, np.cumsum([0, *(len(rows[i][0]) for i in own)]), sign, TRIGRAM_SLOTS
        )
        margins = np.array([weights[rows[i][0]] @ rows[i][1] for i in own])
        pairs.append((a, b, weights, *fit_sigmoid(margins, sign)))
    return Choice(classes, pairs)


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from texts of known language; rows without a text or language are left out.

    About ``fit_rows`` texts of every language are used, chosen by a hash of the key.
    """
    known = labelled.where(F.col(language).isNotNull() & (F.length(text) > 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_trigram_shares(t) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(language), pa.array([r[0] for r in rows], pa.list_(pa.int64())), pa.array([r[1] for r in rows], pa.list_(pa.float64()))], ["language", "slots", "shares"])

    sample = sample_classes(known, language, key, text, fit_rows).select(language, text).mapInArrow(run, "language string, slots array<long>, shares array<double>").toPandas()
    rows, languages = list(zip(sample["slots"], sample["shares"])), sample["language"].to_numpy(str)
    families = np.array([family_of(x) for x in languages], str)
    inside = {}
    for family in sorted(set(families.tolist())):
        own = np.flatnonzero(families == family)
        inside[family] = _fit_choice([rows[i] for i in own], languages[own])
    return LanguageModel(_fit_choice(rows, families), inside)


def _decide(choice: Choice, slots: np.ndarray, bounds: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's best class, and the lowest probability of it against any other."""
    worst = np.ones((len(bounds), len(choice.classes)))
    for a, b, weights, slope, shift in choice.pairs:
        sums = np.concatenate([[0.0], np.cumsum(weights[slots])])
        margin = (sums[ends] - sums[bounds]) / np.maximum(ends - bounds, 1)
        first = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        worst[:, a] = np.minimum(worst[:, a], first)
        worst[:, b] = np.minimum(worst[:, b], 1 - first)
    best = worst.argmax(1)
    return best, worst[np.arange(len(best)), best]


def _has_letter(column: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    latin = np.concatenate([[0], np.cumsum((NORMAL[data] >= 0x61) & (NORMAL[data] < 0x7B))])
    found = np.diff(latin[offsets]) > 0
    for row in np.flatnonzero(~found):
        found[row] = any(map(str.isalpha, column[row].as_py() or ""))
    return found


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the confidence from 0 to 1; the whole text is read.

    Texts without a letter, null ones included, are ``und`` with a score of 0,
    and so is every text if the model knows no language. Columns named like the
    results are replaced.
    """
    kept = docs.select([c for c in docs.columns if c not in ("lang_pred", "score")])
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            data, offsets = text_buffer(block.column(text))
            slots, starts = trigram_slots(data), offsets[:-1]
            ends = np.maximum(offsets[1:] - 2, starts)
            names, score = np.full(block.num_rows, UNDETERMINED, object), np.zeros(block.num_rows)
            if model.languages:
                family, sure = _decide(model.family, slots, starts, ends)
                for number, name in enumerate(model.family.classes):
                    own = np.flatnonzero(family == number)
                    if len(own):
                        best, within = _decide(model.languages[name], slots, starts[own], ends[own])
                        names[own], score[own] = np.array(model.languages[name].classes, object)[best], sure[own] * within
            unknown = ~_has_letter(block.column(text), data, offsets)
            names[unknown], score[unknown] = UNDETERMINED, 0.0
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(names, pa.string()), pa.array(score)], schema.names)

    return kept.mapInArrow(run, schema)
