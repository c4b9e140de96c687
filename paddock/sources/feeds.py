"""Declarations of the eight raw feeds of a weekly batch.

Each batch is a folder ``<root>/<yyyy-MM-dd>/`` holding the eight feeds. A
feed declaration fixes everything the readers and the ingestion jobs need:
the file layout, the schema the file is read with (never inferred), the key
that identifies a row, and whether the feed is a snapshot dimension (replaced
whole by every batch) or an incremental fact feed (upserted by key).

Ids are 64-bit: the feeds' ids outgrow 32 bits at warehouse scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# File layouts of the raw feeds.
CSV_HEADER = "csv_header"  # one CSV file with a header line
CSV_FOLDER = "csv_folder"  # a folder of headerless CSV parts
JSON_LINES = "json_lines"  # one JSON object per line
JSON_DOCUMENT = "json_document"  # one multi-line JSON document (a top-level array)
JSON_DOCUMENT_FOLDER = "json_document_folder"  # a folder of multi-line JSON documents

SNAPSHOT = "snapshot"
FACT = "fact"

BATCH_COLUMN = "file_date"
BATCH_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class Feed:
    """One raw feed of a batch folder."""

    name: str
    path: str
    layout: str
    schema: StructType
    key: tuple[str, ...]
    kind: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def multiline(self) -> bool:
        return self.layout in (JSON_DOCUMENT, JSON_DOCUMENT_FOLDER)

    @property
    def is_csv(self) -> bool:
        return self.layout in (CSV_HEADER, CSV_FOLDER)

    def with_batch_schema(self) -> StructType:
        """The feed schema plus the batch date, as feed tables store it."""
        return StructType(self.schema.fields + [StructField(BATCH_COLUMN, StringType(), True)])


DRIVER_NAME = StructType(
    [StructField("forename", StringType(), True), StructField("surname", StringType(), True)]
)

CIRCUITS = Feed(
    name="circuits",
    path="circuits.csv",
    layout=CSV_HEADER,
    schema=_schema(
        ("circuitId", LongType()),
        ("circuitRef", StringType()),
        ("name", StringType()),
        ("location", StringType()),
        ("country", StringType()),
        ("lat", DoubleType()),
        ("lng", DoubleType()),
        ("alt", IntegerType()),
        ("url", StringType()),
    ),
    key=("circuitId",),
    kind=SNAPSHOT,
)

RACES = Feed(
    name="races",
    path="races.csv",
    layout=CSV_HEADER,
    schema=_schema(
        ("raceId", LongType()),
        ("year", IntegerType()),
        ("round", IntegerType()),
        ("circuitId", LongType()),
        ("name", StringType()),
        ("date", StringType()),
        ("time", StringType()),
        ("url", StringType()),
    ),
    key=("raceId",),
    kind=SNAPSHOT,
)

CONSTRUCTORS = Feed(
    name="constructors",
    path="constructors.json",
    layout=JSON_LINES,
    schema=_schema(
        ("constructorId", LongType()),
        ("constructorRef", StringType()),
        ("name", StringType()),
        ("nationality", StringType()),
        ("url", StringType()),
    ),
    key=("constructorId",),
    kind=SNAPSHOT,
)

DRIVERS = Feed(
    name="drivers",
    path="drivers.json",
    layout=JSON_LINES,
    schema=_schema(
        ("driverId", LongType()),
        ("driverRef", StringType()),
        ("number", IntegerType()),
        ("code", StringType()),
        ("name", DRIVER_NAME),
        ("dob", DateType()),
        ("nationality", StringType()),
        ("url", StringType()),
    ),
    key=("driverId",),
    kind=SNAPSHOT,
)

RESULTS = Feed(
    name="results",
    path="results.json",
    layout=JSON_LINES,
    schema=_schema(
        ("resultId", LongType()),
        ("raceId", LongType()),
        ("driverId", LongType()),
        ("constructorId", LongType()),
        ("number", IntegerType()),
        ("grid", IntegerType()),
        ("position", IntegerType()),
        ("positionText", StringType()),
        ("positionOrder", IntegerType()),
        ("points", FloatType()),
        ("laps", IntegerType()),
        ("time", StringType()),
        ("milliseconds", IntegerType()),
        ("fastestLap", IntegerType()),
        ("rank", IntegerType()),
        ("fastestLapTime", StringType()),
        ("fastestLapSpeed", FloatType()),
        ("statusId", StringType()),
    ),
    # The upsert key. Cleaning also needs driverId (one row per race and driver).
    key=("resultId", "raceId"),
    kind=FACT,
)

PIT_STOPS = Feed(
    name="pit_stops",
    path="pit_stops.json",
    layout=JSON_DOCUMENT,
    schema=_schema(
        ("raceId", LongType()),
        ("driverId", LongType()),
        ("stop", IntegerType()),
        ("lap", IntegerType()),
        ("time", StringType()),
        ("duration", StringType()),
        ("milliseconds", IntegerType()),
    ),
    key=("raceId", "driverId", "stop"),
    kind=FACT,
)

LAP_TIMES = Feed(
    name="lap_times",
    path="lap_times",
    layout=CSV_FOLDER,
    schema=_schema(
        ("raceId", LongType()),
        ("driverId", LongType()),
        ("lap", IntegerType()),
        ("position", IntegerType()),
        ("time", StringType()),
        ("milliseconds", IntegerType()),
    ),
    key=("raceId", "driverId", "lap"),
    kind=FACT,
)

QUALIFYING = Feed(
    name="qualifying",
    path="qualifying",
    layout=JSON_DOCUMENT_FOLDER,
    schema=_schema(
        ("qualifyId", LongType()),
        ("raceId", LongType()),
        ("driverId", LongType()),
        ("constructorId", LongType()),
        ("number", IntegerType()),
        ("position", IntegerType()),
        ("q1", StringType()),
        ("q2", StringType()),
        ("q3", StringType()),
    ),
    key=("qualifyId", "raceId"),
    kind=FACT,
)

SNAPSHOT_FEEDS: tuple[Feed, ...] = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS)
FACT_FEEDS: tuple[Feed, ...] = (RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
ALL_FEEDS: tuple[Feed, ...] = SNAPSHOT_FEEDS + FACT_FEEDS
FEEDS: dict[str, Feed] = {feed.name: feed for feed in ALL_FEEDS}


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None


def check_batch_date(file_date: str) -> str:
    """Validate a batch date (``yyyy-MM-dd``) before it is used as a value or a path."""
    import re
    from datetime import date

    if not isinstance(file_date, str) or not re.match(BATCH_PATTERN, file_date):
        raise ValueError(f"batch date must look like yyyy-MM-dd, got {file_date!r}")
    date.fromisoformat(file_date)
    return file_date
