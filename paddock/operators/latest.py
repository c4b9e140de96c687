"""Pick one row per key by an ordering, as one map-side-combinable aggregation.

Replaying a series of upserts (each batch replaces matching keys wholly and
keeps the rest) leaves, for every key, the row of the latest batch that sent
it. That is ``max(struct(order..., row...))`` per key: a single shuffle whose
partial aggregation collapses hot keys before they move, where a
``row_number()`` window would sort every copy of a hot key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def grouped(df: DataFrame, key: Sequence[str]) -> GroupedData:
    """``df`` by ``key``, for aggregates of whole rows.

    Spark sorts rows for those. A hash of the key comes first, as it tells nearly all keys apart in one
    comparison; dates and races are the same in very many rows. It is left in the result as ``_key_hash``.
    """
    return df.groupBy(F.xxhash64(*key).alias("_key_hash"), *key)


def _pick(df: DataFrame, key: Sequence[str], order: Sequence[Column], fn) -> DataFrame:
    key = list(key)
    order_names = [f"_o{i}" for i in range(len(order))]
    values = [c for c in df.columns if c not in key]
    ranked = F.struct(
        *[expr.alias(name) for expr, name in zip(order, order_names)],
        *[F.col(c) for c in values],
    )
    return grouped(df, key).agg(fn(ranked).alias("_row")).select(*key, *[F.col(f"_row.{c}") for c in values]).select(
        *df.columns
    )


def last_by(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple."""
    return _pick(df, key, order, F.max)


def first_by(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row with the least ``order`` tuple."""
    return _pick(df, key, order, F.min)


def replay_upserts(df: DataFrame, key: Sequence[str], batch: str = "file_date") -> DataFrame:
    """State left by upserting the batches of ``df`` in batch order.

    ``df`` holds the cleaned rows of every batch (one row per batch and key).
    """
    return last_by(df, key, [F.col(batch)])
