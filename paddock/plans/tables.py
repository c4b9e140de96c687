"""Declarations of the stored tables of the processed and presentation layers.

Each declaration fixes a table's column order and types, the column that
splits its storage into directories, and the key its upserts match on. The
jobs write and read through these declarations, so a table always comes
back with the declared types and order whatever its files infer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PROCESSED = "processed"
PRESENTATION = "presentation"
RAW = "raw"

_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "FLOAT": FloatType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "BOOLEAN": BooleanType(),
}


def schema_of(ddl: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """A stored table: layer, ordered schema, storage split and upsert key.

    With ``blocks``, the values of the one partition column (whole numbers) share so many folders.
    """

    name: str
    layer: str
    schema: StructType
    partition_by: str | tuple[str, ...] | None = None
    key: tuple[str, ...] = ()
    blocks: int = 0

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def partition_columns(self) -> list[str]:
        if self.partition_by is None:
            return []
        if isinstance(self.partition_by, str):
            return [self.partition_by]
        return list(self.partition_by)

    @property
    def folder_columns(self) -> list[str]:
        """The columns that name the folders of the stored files."""
        return [f"{name}_block" for name in self.partition_columns] if self.blocks else self.partition_columns

    def ddl_columns(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in self.schema.fields)


#: Folders that the races of a table are dealt to. Years of results hold far more races than a store should have folders.
RACE_BLOCKS = 32

AUDIT = "file_date STRING, ingestion_date TIMESTAMP"

CIRCUITS = TableSpec(
    "circuits",
    PROCESSED,
    schema_of(
        "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, country STRING, "
        f"latitude DOUBLE, longitude DOUBLE, altitude INT, {AUDIT}"
    ),
    key=("circuit_id",),
)
RACES = TableSpec(
    "races",
    PROCESSED,
    schema_of(
        f"race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, race_timestamp TIMESTAMP, {AUDIT}"
    ),
    partition_by="race_year",
    key=("race_id",),
)
CONSTRUCTORS = TableSpec(
    "constructors",
    PROCESSED,
    schema_of(f"constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, {AUDIT}"),
    key=("constructor_id",),
)
DRIVERS = TableSpec(
    "drivers",
    PROCESSED,
    schema_of(
        "driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, dob DATE, "
        f"nationality STRING, {AUDIT}"
    ),
    key=("driver_id",),
)
RESULTS = TableSpec(
    "results",
    PROCESSED,
    schema_of(
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, grid INT, "
        "position INT, position_text STRING, position_order INT, points FLOAT, laps INT, time STRING, "
        "milliseconds INT, fastest_lap INT, rank INT, fastest_lap_time STRING, fastest_lap_speed FLOAT, "
        f"{AUDIT}"
    ),
    partition_by="race_id",
    key=("result_id", "race_id"),
    blocks=RACE_BLOCKS,
)
PIT_STOPS = TableSpec(
    "pit_stops",
    PROCESSED,
    schema_of(
        "race_id BIGINT, driver_id BIGINT, stop INT, lap INT, time STRING, duration STRING, milliseconds INT, "
        f"{AUDIT}"
    ),
    partition_by="race_id",
    key=("race_id", "driver_id", "stop"),
    blocks=RACE_BLOCKS,
)
LAP_TIMES = TableSpec(
    "lap_times",
    PROCESSED,
    schema_of(f"race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT, {AUDIT}"),
    partition_by="race_id",
    key=("race_id", "driver_id", "lap"),
    blocks=RACE_BLOCKS,
)
QUALIFYING = TableSpec(
    "qualifying",
    PROCESSED,
    schema_of(
        "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
        f"position INT, q1 STRING, q2 STRING, q3 STRING, {AUDIT}"
    ),
    partition_by="race_id",
    key=("qualify_id", "race_id"),
    blocks=RACE_BLOCKS,
)
QUARANTINE = TableSpec(
    "quarantine",
    PROCESSED,
    schema_of("table_name STRING, reason STRING, record STRING, file_date STRING"),
    partition_by=("table_name", "file_date"),
)

RACE_RESULTS = TableSpec(
    "race_results",
    PRESENTATION,
    schema_of(
        "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, "
        "driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, grid INT, "
        "fastest_lap INT, race_time STRING, points FLOAT, position INT, file_date STRING, created_date TIMESTAMP"
    ),
    partition_by="race_id",
    key=("race_id", "driver_name"),
    blocks=RACE_BLOCKS,
)
DRIVER_STANDINGS = TableSpec(
    "driver_standings",
    PRESENTATION,
    schema_of(
        "race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, wins BIGINT, rank INT"
    ),
    partition_by="race_year",
    key=("race_year", "driver_name", "driver_nationality"),
)
CONSTRUCTOR_STANDINGS = TableSpec(
    "constructor_standings",
    PRESENTATION,
    schema_of("race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT"),
    partition_by="race_year",
    key=("race_year", "team"),
)
CALCULATED_RACE_RESULTS = TableSpec(
    "calculated_race_results",
    PRESENTATION,
    schema_of(
        "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, position INT, "
        "points INT, calculated_points INT, created_date TIMESTAMP, updated_date TIMESTAMP"
    ),
    key=("driver_id", "race_id"),
)
RACE_WEEKENDS = TableSpec(
    "race_weekends",
    PRESENTATION,
    schema_of(
        "race_id BIGINT, driver_id BIGINT, race_year INT, race_name STRING, driver_name STRING, team STRING, grid INT, "
        "position INT, points FLOAT, qualifying_position INT, laps BIGINT, laps_led BIGINT, best_lap_ms INT, "
        "pit_stops BIGINT, pit_stop_ms BIGINT"
    ),
    partition_by="race_year",
    key=("race_id", "driver_id"),
)
LAP_CHART = TableSpec(
    "lap_chart",
    PRESENTATION,
    schema_of(
        "race_id BIGINT, driver_id BIGINT, lap INT, position INT, lap_ms INT, elapsed_ms BIGINT, gap_ms BIGINT, "
        "pitted BOOLEAN, stint INT"
    ),
    key=("race_id", "driver_id", "lap"),
)

SNAPSHOT_TABLES = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS)
FACT_TABLES = (RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
REPORT_TABLES = (RACE_RESULTS, DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS, CALCULATED_RACE_RESULTS)
STORED_TABLES = SNAPSHOT_TABLES + FACT_TABLES + REPORT_TABLES
TABLES = {spec.name: spec for spec in STORED_TABLES + (QUARANTINE,)}

# The processed table each feed is loaded into.
TABLE_OF_FEED = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
}


def history_of(spec: TableSpec) -> TableSpec:
    """The table that keeps every version of a snapshot table's rows."""
    values = [f for f in spec.schema if f.name not in ("file_date", "ingestion_date")]
    dates = schema_of("valid_from STRING, valid_to STRING")
    return TableSpec(f"{spec.name}_history", PROCESSED, StructType([*values, *dates]), key=(*spec.key, "valid_from"))


AUDIT_COLUMNS = ("ingestion_date", "created_date", "updated_date")
