"""Load and quality checks over the stored tables.

Each check is an aggregation or an outer/semi join over stored tables,
written so that hot keys are combined map-side and dimension tables are the
only sides Spark may choose to broadcast (by their measured size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import full_name
from paddock.operators.latest import last_by
from paddock.plans.weekend import ENTRY, current_results


def results_duplicate_keys(results: DataFrame) -> DataFrame:
    """(race_id, driver_id) pairs held by more than one stored result row."""
    return (
        results.groupBy("race_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .orderBy(F.col("race_id").asc(), F.col("driver_id").desc())
    )


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def rows_per_race(results: DataFrame, race_results: DataFrame) -> DataFrame:
    """Stored rows per race in results and in race_results (0 where absent)."""
    joined = _count_by(results, "race_id", "result_rows").join(
        _count_by(race_results, "race_id", "report_rows"), "race_id", "full_outer"
    )
    return joined.select(
        "race_id",
        F.coalesce("result_rows", F.lit(0)).alias("result_rows"),
        F.coalesce("report_rows", F.lit(0)).alias("report_rows"),
    ).orderBy(F.col("race_id").desc())


def standings_rows_per_season(driver_standings: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    """Driver and team standings rows per season (0 where absent)."""
    joined = _count_by(driver_standings, "race_year", "driver_rows").join(
        _count_by(constructor_standings, "race_year", "team_rows"), "race_year", "full_outer"
    )
    return joined.select(
        "race_year",
        F.coalesce("driver_rows", F.lit(0)).alias("driver_rows"),
        F.coalesce("team_rows", F.lit(0)).alias("team_rows"),
    ).orderBy(F.col("race_year").desc())


def season_leaders(driver_standings: DataFrame) -> DataFrame:
    """Drivers ranked first in each season (several on a tie)."""
    return (
        driver_standings.where(F.col("rank") == 1)
        .select("race_year", "driver_name", "driver_nationality", "total_points", "wins")
        .orderBy("race_year")
    )


def team_season_leaders(constructor_standings: DataFrame) -> DataFrame:
    """Teams ranked first in each season (several on a tie)."""
    return (
        constructor_standings.where(F.col("rank") == 1)
        .select("race_year", "team", "total_points", "wins")
        .orderBy("race_year")
    )


def orphan_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """Stored results the reporting inner joins drop, with the reason flags.

    Left joins to the current snapshots (one row per id). ``missing_circuit``
    is only true when the race exists.
    """
    fact = results.select("result_id", "race_id", "driver_id", "constructor_id")
    race = races.select("race_id", "circuit_id", F.lit(True).alias("_race"))
    circuit = circuits.select("circuit_id", F.lit(True).alias("_circuit"))
    driver = drivers.select("driver_id", F.lit(True).alias("_driver"))
    team = constructors.select("constructor_id", F.lit(True).alias("_team"))
    joined = (
        fact.join(race, "race_id", "left")
        .join(circuit, "circuit_id", "left")
        .join(driver, "driver_id", "left")
        .join(team, "constructor_id", "left")
    )
    flags = joined.select(
        "result_id",
        "race_id",
        F.col("_race").isNull().alias("missing_race"),
        F.col("_driver").isNull().alias("missing_driver"),
        F.col("_team").isNull().alias("missing_constructor"),
        (F.col("_race").isNotNull() & F.col("_circuit").isNull()).alias("missing_circuit"),
    )
    return flags.where(
        F.col("missing_race") | F.col("missing_driver") | F.col("missing_constructor") | F.col("missing_circuit")
    )


def current_results(results: DataFrame) -> DataFrame:
    """Per (race_id, driver_id): the stored row of the latest batch, lowest result_id on a tie."""
    return last_by(results, ["race_id", "driver_id"], [F.col("file_date"), -F.col("result_id")])


def stale_calculated_results(calculated: DataFrame, results: DataFrame) -> DataFrame:
    """Scored rows whose current result is missing, unplaced or outside the top ten."""
    current = current_results(results).select(
        "race_id", "driver_id", F.col("position").alias("current_position"), F.lit(True).alias("_has")
    )
    joined = calculated.select(
        "driver_id", "race_id", F.col("position").alias("stored_position"), "calculated_points"
    ).join(current, ["race_id", "driver_id"], "left")
    stale = F.col("_has").isNull() | F.col("current_position").isNull() | (F.col("current_position") > 10)
    return joined.where(stale).select(
        "driver_id", "race_id", "stored_position", "current_position", "calculated_points"
    )


def name_collisions(drivers_raw: DataFrame, constructors_raw: DataFrame) -> DataFrame:
    """Driver and team names held by two or more distinct ids in one batch.

    Takes raw feed rows of a batch; NULL names are ignored and repeated rows
    of one id count once.
    """
    drivers = drivers_raw.select(F.lit("driver").alias("kind"), full_name("name").alias("name"), F.col("driverId").alias("id"))
    teams = constructors_raw.select(F.lit("team").alias("kind"), F.col("name"), F.col("constructorId").alias("id"))
    named = drivers.unionByName(teams).where(F.col("name").isNotNull() & F.col("id").isNotNull())
    pairs = named.distinct()
    return (
        pairs.groupBy("kind", "name")
        .agg(F.count(F.lit(1)).alias("id_count"))
        .where(F.col("id_count") >= 2)
    )


def change_counts(loaded: DataFrame, key: list[str] | tuple[str, ...], table_name: str) -> DataFrame:
    """Per batch: kept keys no earlier batch kept (inserted) and the rest (updated).

    Two aggregations joined on the batch date; the per-batch side has one
    row per batch, so nothing is shuffled per key twice.
    """
    kept = loaded.select(*key, "file_date")
    totals = kept.groupBy("file_date").agg(F.count(F.lit(1)).alias("_kept"))
    firsts = (
        kept.groupBy(*key).agg(F.min("file_date").alias("file_date")).groupBy("file_date").agg(
            F.count(F.lit(1)).alias("inserted")
        )
    )
    joined = totals.join(firsts, "file_date", "left")
    inserted = F.coalesce("inserted", F.lit(0))
    return joined.select(
        F.lit(table_name).alias("table_name"),
        "file_date",
        inserted.cast("bigint").alias("inserted"),
        (F.col("_kept") - inserted).cast("bigint").alias("updated"),
    )


def merge_counts(scored: DataFrame, batch_dates: DataFrame) -> DataFrame:
    """Per batch: rows offered to the scoring merge and stored rows after it.

    ``batch_dates`` holds one ``file_date`` per batch. Stored rows only grow
    (nothing is deleted), so they are the running count of keys by the batch
    that first offered them; the running sum is a window over one row per
    batch.
    """
    offered = scored.groupBy("file_date").agg(F.count(F.lit(1)).alias("source_rows"))
    first = (
        scored.groupBy("driver_id", "race_id")
        .agg(F.min("file_date").alias("file_date"))
        .groupBy("file_date")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    per_batch = batch_dates.distinct().join(offered, "file_date", "left").join(first, "file_date", "left")
    running = Window.orderBy("file_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "file_date",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("bigint").alias("target_rows"),
    )


def lap_time_summary(lap_times: DataFrame) -> DataFrame:
    """Per race and driver: laps, best, total and mean lap time (NULLs ignored)."""
    return lap_times.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_lap_ms"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.avg("milliseconds").alias("avg_lap_ms"),
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: number of stops, total and longest stop time."""
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_stop_ms"),
        F.max("milliseconds").alias("longest_stop_ms"),
    )


def feed_disagreements(results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Races and drivers whose result contradicts their laps, stops or qualifying, or is missing.

    One row per failed check: ``no_result`` (rows in other feeds only), ``laps`` (number of laps,
    in races with any lap time), ``late_stop`` (a stop after the last lap) and ``team``. Unknown
    values contradict nothing. Laps, stops and qualifying are summed up together in one shuffle.
    """
    lap = lap_times.select(*ENTRY, F.lit(1).alias("lap"))
    stop = pit_stops.select(*ENTRY, F.col("lap").alias("stop_lap"))
    start = qualifying.where("driver_id IS NOT NULL")
    others = lap.unionByName(stop, allowMissingColumns=True).unionByName(start.select(*ENTRY), allowMissingColumns=True).groupBy(*ENTRY).agg(
        F.count("lap").alias("laps_driven"), F.max("stop_lap").alias("last_stop"), F.count("*").alias("other_rows"))
    entries = (
        current_results(results).select(*ENTRY, "laps", "constructor_id", F.lit(True).alias("has_result"))
        .join(others, ENTRY, "full")
        .join(last_by(start, ENTRY, [F.col("file_date"), -F.col("qualify_id")]).select(*ENTRY, F.col("constructor_id").alias("qualified_for")), ENTRY, "left")
        .withColumn("timed", F.max(F.col("laps_driven") > 0).over(Window.partitionBy("race_id")))
    )
    checks = {  # name: when it fails, and the two values
        "no_result": ("has_result IS NULL", "NULL", "other_rows"),
        "laps": ("timed AND laps != coalesce(laps_driven, 0)", "laps", "coalesce(laps_driven, 0)"),
        "late_stop": ("last_stop > laps", "laps", "last_stop"),
        "team": ("constructor_id != qualified_for", "constructor_id", "qualified_for"),
    }
    rows = ", ".join(
        f"IF({failed}, struct('{name}' AS check_name, CAST({ours} AS bigint) AS result_value, CAST({theirs} AS bigint) AS feed_value), NULL)"
        for name, (failed, ours, theirs) in checks.items())
    return entries.selectExpr(*ENTRY, f"inline(array_compact(array({rows})))")
