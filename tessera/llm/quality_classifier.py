"""Score text quality with a naive Bayes support vector machine.

Which word unigrams and bigrams a text holds are its features. Each is scaled
by how much likelier it is in good than in bad labelled texts (its class
log-count ratio), and a linear hinge-loss model is fitted on the scaled rows.
The ratios count every labelled text; the model is fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.linear_svm import fit_sigmoid, fit_svm
from tessera.llm.text_blocks import blocks, find_words, mix, text_buffer
from tessera.llm.training_rows import sample_classes

#: Features are hashed into this many slots (a power of two).
SLOTS = 1 << 16

#: Labelled texts of each class that the hinge-loss model is fitted on.
FIT_ROWS = 3_000


@dataclass(frozen=True)
class QualityModel:
    """What the slots of a text add to its margin and to its squared length, and the margin's sigmoid."""

    gains: np.ndarray
    squares: np.ndarray
    slope: float
    shift: float


def text_features(column: pa.Array, slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature slots of every text: all slots on end, and the n + 1 bounds between texts.

    A word has three features: its lower-case form, its pair with the next
    word, and its ending: a last capital, the two bytes that follow it, and
    whether the next word is the same. Shouting, markup and stuttering show in
    the last one.
    """
    data, offsets = text_buffer(column)
    words = find_words(data, offsets)
    sizes = np.diff(words.bounds)
    text, limit = np.repeat(np.arange(len(column)), sizes), np.repeat(offsets[1:], sizes)
    follows = np.append(text[1:] == text[:-1], np.zeros(min(1, len(text)), bool))
    after = np.roll(words.hashes, -1)
    padded = np.append(data, np.zeros(2, np.uint8)).astype(np.uint64)
    next_one, next_two = (np.where(words.ends + k < limit, padded[words.ends + k], np.uint64(0)) for k in (0, 1))
    last = padded[words.ends - 1]
    capital = (last >= 0x41) & (last < 0x5B)
    ending = next_one << np.uint64(16) | next_two << np.uint64(8) | capital.astype(np.uint64) << np.uint64(1) | (follows & (after == words.hashes)).astype(np.uint64)
    shape = mix(ending + np.uint64(1 << 40))
    pairs = mix(words.hashes * np.uint64(3) + after)[follows]
    owner = np.concatenate([text, text, text[follows]]).astype(np.uint64)
    slot = np.concatenate([words.hashes, shape, pairs]) & np.uint64(slots - 1)
    distinct = np.unique(owner * np.uint64(slots) + slot)
    return (distinct & np.uint64(slots - 1)).astype(np.int32), np.searchsorted(distinct, np.arange(len(column) + 1, dtype=np.uint64) * np.uint64(slots))


def log_count_ratios(labelled: DataFrame, text: str, label: str, slots: int = SLOTS) -> np.ndarray:
    """How much likelier each slot is in texts labelled 1 than in those labelled 0, over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * slots, np.int64)
        for block in blocks(batches, text):
            features, bounds = text_features(block.column(text), slots)
            own = np.repeat(block.column(label).to_numpy(zero_copy_only=False).astype(np.int64), np.diff(bounds))
            counts += np.bincount(own * slots + features, minlength=2 * slots)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["cell", "n"])

    cells = labelled.select(text, label).mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones(2 * slots)
    np.add.at(counts, cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.int64))
    bad, good = counts[:slots], counts[slots:]
    return np.log(good / good.sum()) - np.log(bad / bad.sum())


def fit_quality(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", slots: int = SLOTS, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn from labelled texts; label 1 means good.

    The log-count ratios cover all rows. The support vector machine sees
    about ``fit_rows`` texts of each label, chosen by a hash of the key. If one
    label is missing, every text scores one half.
    """
    labelled = labelled.where(F.col(label).isin(0, 1)).select(key, text, F.col(label).cast("int").alias(label))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            features, bounds = text_features(block.column(text), slots)
            yield pa.RecordBatch.from_arrays([block.column(label), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(features))], [label, "slots"])

    sample = sample_classes(labelled, label, key, text, fit_rows).select(text, label).mapInArrow(run, f"{label} int, slots array<int>")
    rows = sample.limit(3 * fit_rows).toPandas()
    labels = np.where(rows[label].to_numpy() == 1, 1, -1)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(slots), np.zeros(slots), 1.0, 0.0)
    ratios = log_count_ratios(labelled, text, label, slots)
    rows["slots"] = [np.asarray(own, np.int64) for own in rows["slots"]]
    values = [ratios[own] / max(np.linalg.norm(ratios[own]), 1e-9) for own in rows["slots"]]
    held = np.random.default_rng(0).permutation(len(labels)) % 4 == 0  # for the sigmoid
    train = np.flatnonzero(~held)
    weights = fit_svm(
        np.concatenate([rows["slots"][i] for i in train]), np.concatenate([values[i] for i in train]), np.cumsum([0, *(len(values[i]) for i in train)]), labels[train], slots
    )
    margins = np.array([weights[own] @ value for own, value in zip(rows["slots"], values)])
    return QualityModel(weights * ratios, ratios**2, *fit_sigmoid(margins[held], labels[held]))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability that each text is good, as ``score``; null and empty texts are scored by the shift alone."""
    schema = docs.select(key, F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            features, bounds = text_features(block.column(text), len(model.gains))
            gain, square = (np.diff(np.concatenate([[0.0], np.cumsum(part[features])])[bounds]) for part in (model.gains, model.squares))
            margin = gain / np.sqrt(np.maximum(square, 1e-18))
            score = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([block.column(key), pa.array(score)], schema.names)

    return docs.select(key, text).mapInArrow(run, schema)
