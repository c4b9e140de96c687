"""Per-batch validation of feed rows: keep one row per key, set aside the rest.

Within one batch a row is set aside (quarantined) when a key column is NULL
(reason ``null_key``), or when its key occurs with differing values in the
same batch (reason ``conflicting_key``; every row of that key goes). Exact
repeats are kept once.

The whole check is one aggregation per ``(batch, key)``: the least and
greatest row value (as a struct). The key has exactly one
version when least equals greatest. Aggregating, rather than a window over
the key, lets Spark combine rows map-side before the shuffle, so a key
repeated millions of times (one group of copies holding a third of a feed)
is collapsed in every task instead of landing whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.latest import grouped
from paddock.sources.feeds import BATCH_COLUMN

NULL_KEY = "null_key"
CONFLICTING_KEY = "conflicting_key"

_LO, _HI = "_lo", "_hi"


def any_null(columns: list[str] | tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


@dataclass
class Cleaned:
    """Outcome of validating feed rows, batch by batch.

    ``kept`` has the input's columns, one row per (batch, key). ``conflicts`` has
    ``file_date`` and the key of every conflicting key.
    """

    kept: DataFrame
    conflicts: DataFrame
    key: tuple[str, ...]

    def rejected_rows(self, rows: DataFrame) -> DataFrame:
        """The input rows that were set aside, with their reason.

        A semi join of the input to the (usually few) conflicting keys; Spark
        picks the join strategy from the runtime size of that key set.
        """
        nulls = rows.where(any_null(self.key)).withColumn("reason", F.lit(NULL_KEY))
        conflicting = (
            rows.where(~any_null(self.key))
            .join(self.conflicts, [BATCH_COLUMN, *self.key], "left_semi")
            .withColumn("reason", F.lit(CONFLICTING_KEY))
        )
        return nulls.unionByName(conflicting)


def _versions(df: DataFrame, group: list[str], values: list[str]) -> DataFrame:
    row = ", ".join(f"`{v}`" for v in values)
    return grouped(df, group).agg(
        F.expr(f"min(struct({row}))").alias(_LO),
        F.expr(f"max(struct({row}))").alias(_HI),
    ).drop("_key_hash")


def clean_by_key(df: DataFrame, key: tuple[str, ...] | list[str]) -> Cleaned:
    """Keep one row per (batch, key); set aside NULL and conflicting keys.

    ``df`` must carry the batch column ``file_date``.
    """
    key = tuple(key)
    columns = df.columns
    values = [c for c in columns if c not in key and c != BATCH_COLUMN]
    valid = _versions(df.where(~any_null(key)), [BATCH_COLUMN, *key], values)
    one_version = F.col(_LO).eqNullSafe(F.col(_HI))
    kept = valid.where(one_version).select(BATCH_COLUMN, *key, f"{_LO}.*").select(*columns)
    return Cleaned(kept=kept, conflicts=_conflicts(df.where(~any_null(key)), [BATCH_COLUMN, *key], values), key=key)


def _conflicts(df: DataFrame, group: list[str], values: list[str]) -> DataFrame:
    """Keys whose rows differ.

    Rows are told apart by a hash of their values, which needs no sort of the whole feed
    as the values themselves would. Hashes leave out NULLs, so it says which values are NULL too.
    """
    row = F.xxhash64(*[F.col(v) for v in values], *[F.col(v).isNull() for v in values]).alias("_row")
    spread = df.select(*group, row).groupBy(*group).agg(F.min("_row").alias(_LO), F.max("_row").alias(_HI))
    return spread.where(f"{_LO} != {_HI}").select(*group)


def clean_results(df: DataFrame) -> Cleaned:
    """Validate result rows batch by batch.

    1. Rows with a NULL ``resultId``, ``raceId`` or ``driverId`` are set aside.
    2. Per (race, driver) only the rows with the lowest ``resultId`` are kept
       (a later id is a provisional copy); the others are dropped.
    3. Rows still sharing ``(resultId, raceId)`` with differing values, for
       instance two drivers under one id, are set aside as conflicting.

    Three aggregations, each combinable map-side; no window over a key.
    """
    columns = df.columns
    by_id = ["raceId", "driverId", "resultId"]
    values = [c for c in columns if c not in by_id and c != BATCH_COLUMN]
    versions = _versions(df.where(~any_null(by_id)), [BATCH_COLUMN, *by_id], values)
    lowest = (
        grouped(versions, [BATCH_COLUMN, "raceId", "driverId"])
        .agg(F.min(F.struct("resultId", _LO, _HI)).alias("_pick"))
        .select(BATCH_COLUMN, "raceId", "driverId", "_pick.*")
    )
    per_key = grouped(lowest, [BATCH_COLUMN, "resultId", "raceId"]).agg(
        F.min(F.struct("driverId", _LO)).alias(_LO),
        F.max(F.struct("driverId", _HI)).alias(_HI),
    )
    one_version = F.col(_LO).eqNullSafe(F.col(_HI))
    kept = (
        per_key.where(one_version)
        .select(
            BATCH_COLUMN,
            "resultId",
            "raceId",
            F.col(f"{_LO}.driverId").alias("driverId"),
            f"{_LO}.{_LO}.*",
        )
        .select(*columns)
    )
    conflicting = per_key.where(~one_version)
    return Cleaned(
        kept=kept,
        conflicts=conflicting.select(BATCH_COLUMN, "resultId", "raceId"),
        key=("resultId", "raceId"),
    )


def rejected_results(df: DataFrame, cleaned: Cleaned) -> DataFrame:
    """Result rows set aside by :func:`clean_results`, with their reason."""
    by_id = ["resultId", "raceId", "driverId"]
    nulls = df.where(any_null(by_id)).withColumn("reason", F.lit(NULL_KEY))
    lowest = df.where(~any_null(by_id)).groupBy(BATCH_COLUMN, "raceId", "driverId").agg(
        F.min("resultId").alias("resultId")
    )
    conflicting = (
        df.where(~any_null(by_id))
        .join(lowest, [BATCH_COLUMN, "raceId", "driverId", "resultId"], "left_semi")
        .join(cleaned.conflicts, [BATCH_COLUMN, "resultId", "raceId"], "left_semi")
        .withColumn("reason", F.lit(CONFLICTING_KEY))
    )
    return nulls.unionByName(conflicting)
