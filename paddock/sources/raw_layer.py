"""The raw layer: SQL tables over one batch folder's files, without copying.

Each feed is registered as an external CSV or JSON table under the raw-layer
types, which differ from the ingestion schemas in two places: results points
are INT (a value such as 4.5 reads as NULL) and the race date is a DATE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from paddock.sources.feeds import ALL_FEEDS, CSV_HEADER, JSON_DOCUMENT, JSON_DOCUMENT_FOLDER, Feed

RAW_DATABASE = "f1_raw"


def raw_schema(feed: Feed) -> StructType:
    """The feed schema with the raw layer's types."""
    overrides = {("results", "points"): IntegerType(), ("races", "date"): DateType()}
    return StructType(
        [
            StructField(f.name, overrides.get((feed.name, f.name), f.dataType), True)
            for f in feed.schema.fields
        ]
    )


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_raw_layer(spark: SparkSession, batch_folder: str, database: str = RAW_DATABASE) -> list[str]:
    """Create the raw database if missing and (re)register one table per feed over the files.

    CSV tables get their header setting, JSON tables their multi-line
    setting; the files stay where they are. Returns the qualified names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for feed in ALL_FEEDS:
        name = f"`{database}`.`{feed.name}`"
        path = f"{batch_folder.rstrip('/')}/{feed.path}"
        if feed.is_csv:
            options = f"path '{path}', header '{'true' if feed.layout == CSV_HEADER else 'false'}'"
            fmt = "csv"
        else:
            multiline = feed.layout in (JSON_DOCUMENT, JSON_DOCUMENT_FOLDER)
            options = f"path '{path}', multiLine '{'true' if multiline else 'false'}'"
            fmt = "json"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({_ddl(raw_schema(feed))}) USING {fmt} OPTIONS ({options})")
        names.append(name)
    return names


def raw_layer_summary(spark: SparkSession, database: str = RAW_DATABASE) -> DataFrame:
    """Per raw table: its column count and row count (malformed lines and repeats included)."""
    parts = []
    for feed in ALL_FEEDS:
        table = spark.table(f"`{database}`.`{feed.name}`")
        parts.append(
            table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(feed.name).alias("table_name"),
                F.lit(len(table.columns)).cast("int").alias("column_count"),
                F.col("row_count").cast("bigint"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
