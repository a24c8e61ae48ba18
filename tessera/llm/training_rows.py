"""Bounded samples of the rows that models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_classes(rows: DataFrame, label: str, key: str, text: str, rows_a_class: int) -> DataFrame:
    """About ``rows_a_class`` rows of every label, or all if there are fewer.

    A row is taken by a hash of its key, or of its text if the key is null, so the
    sample doesn't depend on how rows are partitioned, and none is shuffled.
    """
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    shares = F.map_from_arrays(F.array(*(F.lit(k) for k in counts)), F.array(*(F.lit(min(1.0, rows_a_class / n)) for n in counts.values())))
    chance = F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key))
    return rows.where(F.pmod(chance, F.lit(1_000_003)) < F.element_at(shares, F.col(label)) * 1_000_003)
