"""Ingestion: raw feed rows of a batch -> validated, renamed, stamped rows.

The transforms here are pure DataFrame functions. They work on the rows of
one batch (the weekly job) or of many batches at once (a replay), because
every step is keyed by the batch column ``file_date``.

* :func:`validate` keeps one row per key and batch and counts what it sets
  aside (see :mod:`paddock.operators.cleaning`).
* :func:`to_processed` renames to snake_case, derives columns, drops
  ``url``/``statusId`` and stamps the load time, in one projection.

The jobs that read a batch folder and write the tables are in
:mod:`paddock.plans.loading`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from paddock.functions.columns import RACE_TIME_PATTERN, audit_time
from paddock.operators.cleaning import Cleaned, clean_by_key, clean_results
from paddock.sources.feeds import BATCH_COLUMN, FEEDS, RESULTS, Feed
from paddock.plans import tables as T


def validate(feed: Feed, rows: DataFrame) -> Cleaned:
    """Per-batch validation of a feed's raw rows (which carry ``file_date``)."""
    if feed.name == RESULTS.name:
        return clean_results(rows)
    return clean_by_key(rows, feed.key)


_RACE_TIME = "try_to_timestamp(concat(date, ' ', time, 'Z'), '" + RACE_TIME_PATTERN + "')"

# Processed columns of each feed as SQL expressions over the raw columns:
# one projection per feed, analysed in one call.
PROJECTIONS: dict[str, list[str]] = {
    "circuits": [
        "circuitId AS circuit_id", "circuitRef AS circuit_ref", "name", "location", "country",
        "lat AS latitude", "lng AS longitude", "alt AS altitude",
    ],
    "races": [
        "raceId AS race_id", "year AS race_year", "round", "circuitId AS circuit_id", "name",
        f"{_RACE_TIME} AS race_timestamp",
    ],
    "constructors": [
        "constructorId AS constructor_id", "constructorRef AS constructor_ref", "name", "nationality",
    ],
    "drivers": [
        "driverId AS driver_id", "driverRef AS driver_ref", "number", "code",
        "concat(name.forename, ' ', name.surname) AS name", "dob", "nationality",
    ],
    "results": [
        "resultId AS result_id", "raceId AS race_id", "driverId AS driver_id", "constructorId AS constructor_id",
        "number", "grid", "position", "positionText AS position_text", "positionOrder AS position_order",
        "points", "laps", "time", "milliseconds", "fastestLap AS fastest_lap", "rank",
        "fastestLapTime AS fastest_lap_time", "fastestLapSpeed AS fastest_lap_speed",
    ],
    "pit_stops": [
        "raceId AS race_id", "driverId AS driver_id", "stop", "lap", "time", "duration", "milliseconds",
    ],
    "lap_times": ["raceId AS race_id", "driverId AS driver_id", "lap", "position", "time", "milliseconds"],
    "qualifying": [
        "qualifyId AS qualify_id", "raceId AS race_id", "driverId AS driver_id",
        "constructorId AS constructor_id", "number", "position", "q1", "q2", "q3",
    ],
}


def to_processed(feed_name: str, kept: DataFrame, clock: datetime | Column | None = None) -> DataFrame:
    """Project validated raw rows to the processed table's columns and types.

    Drops ``url`` and ``statusId``, renames to snake_case, builds the driver
    name and the race start, and stamps ``ingestion_date``.
    """
    spec = T.TABLE_OF_FEED[feed_name]
    projected = kept.selectExpr(*PROJECTIONS[feed_name], BATCH_COLUMN).withColumn(
        "ingestion_date", audit_time(clock)
    )
    casts = [f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spec.schema.fields]
    return projected.selectExpr(*casts)


def processed_batch_rows(
    feed_name: str, rows: DataFrame, clock: datetime | Column | None = None
) -> tuple[DataFrame, Cleaned]:
    """Validate and project a feed's rows; returns (processed rows, validation)."""
    cleaned = validate(FEEDS[feed_name], rows)
    return to_processed(feed_name, cleaned.kept, clock), cleaned
