"""Joins that broadcast a table only after checking its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: Tables up to this size are sent to every task; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(table: DataFrame, bytes_a_value: int = 40, size: Column | None = None) -> DataFrame:
    """The table, computed once, and marked for broadcast if it is small.

    Its size is taken as ``bytes_a_value`` for each value, or as the sum of
    ``size`` over its rows.
    """
    staged = materialize(table, "join-side")
    total = staged.agg(F.sum(F.lit(len(table.columns) * bytes_a_value) if size is None else size)).first()[0]
    return F.broadcast(staged) if (total or 0) <= BROADCAST_BYTES else staged
