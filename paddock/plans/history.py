"""Every version of the snapshot tables, which each batch overwrites, with its dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAMPS = ("file_date", "ingestion_date")


def versions(snapshots: DataFrame, key: str, dates: Sequence[str]) -> DataFrame:
    """One row per longest run of successive batches in which ``key`` kept the same values.

    ``snapshots`` holds the processed rows of every batch, ``dates`` the batches in order, also
    those in which a key is absent. ``valid_to`` is the batch that ended the version, null for
    the current one. A key that comes back, or takes old values again, starts a new version.
    So the rows with ``valid_from <= D`` and ``valid_to`` null or after D are the table of batch D.
    """
    values = [c for c in snapshots.columns if c != key and c not in STAMPS]
    calendar = F.array(*map(F.lit, dates)).cast("array<string>")  # one entry per weekly batch
    row = F.struct(*values)
    in_order = Window.partitionBy(key).orderBy("_batch")
    goes_on = (F.lag("_batch").over(in_order) == F.col("_batch") - 1) & F.lag("_row").over(in_order).eqNullSafe(F.col("_row"))
    runs = (
        snapshots.select(key, F.array_position(calendar, F.col("file_date")).cast("int").alias("_batch"), row.alias("_row"))
        .withColumn("_new", F.when(goes_on, 0).otherwise(1))
        .withColumn("_version", F.sum("_new").over(in_order))
    )
    return (
        runs.groupBy(key, "_version").agg(F.min("_batch").alias("_from"), F.max("_batch").alias("_to"), F.first("_row").alias("_row"))
        .select(key, "_row.*", F.try_element_at(calendar, F.col("_from")).alias("valid_from"), F.try_element_at(calendar, F.col("_to") + 1).alias("valid_to"))
    )
