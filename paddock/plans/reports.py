"""Reporting tables: wide race results, season standings and top-ten scores.

Every function is a pure DataFrame transform. The weekly job applies them to
one batch and upserts the outcome (:mod:`paddock.plans.loading`); the replay
(:mod:`paddock.plans.replay`) applies them to all batches at once, with the
batch date as an extra join and grouping key, and resolves the upserts by
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import audit_time, points_as_int, position_score, wins
from paddock.operators.latest import first_by, last_by
from paddock.operators.ranking import season_rank
from paddock.plans import tables as T

RACE_RESULT_COLUMNS = T.RACE_RESULTS.columns


def widen_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Inner-join processed results to race, circuit, driver and team.

    Rows lacking any match are dropped. ``by`` names extra join columns that
    pair each result with the dimension snapshot of its own batch when many
    batches are joined at once. Returns the race_results columns (without
    ``created_date``) plus ``result_id``.
    """
    by = list(by)
    race = races.select(
        *by,
        "race_id",
        "race_year",
        F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"),
        "circuit_id",
    )
    circuit = circuits.select(*by, "circuit_id", F.col("location").alias("circuit_location"))
    driver = drivers.select(
        *by,
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team = constructors.select(*by, "constructor_id", F.col("name").alias("team"))
    fact = results.select(
        *by,
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        "grid",
        "fastest_lap",
        F.col("time").alias("race_time"),
        "points",
        "position",
        "file_date",
    )
    # The fact joins each dimension in turn, so every dimension is a build
    # side Spark may broadcast by its measured size (a dimension-to-dimension
    # join first would hide the small sides behind a product estimate).
    joined = (
        fact.join(race, [*by, "race_id"], "inner")
        .join(circuit, [*by, "circuit_id"], "inner")
        .join(driver, [*by, "driver_id"], "inner")
        .join(team, [*by, "constructor_id"], "inner")
    )
    return joined.select("result_id", *[c for c in RACE_RESULT_COLUMNS if c != "created_date"])


def race_results_batch(widened: DataFrame, clock: datetime | Column | None = None) -> DataFrame:
    """Rows one batch upserts into race_results.

    Rows without a driver name are left out (see :func:`unnamed_results`); rows of one batch sharing
    (race_id, driver_name), such as namesakes in one race, keep the lowest
    result_id.
    """
    named = widened.where(F.col("driver_name").isNotNull())
    one = first_by(named, ["race_id", "driver_name"], [F.col("result_id")])
    return one.withColumn("created_date", audit_time(clock)).select(*RACE_RESULT_COLUMNS)


def unnamed_results(widened: DataFrame) -> DataFrame:
    """Widened results without a driver name, as rows of the quarantine table."""
    record = F.to_json(F.struct("result_id", *[c for c in RACE_RESULT_COLUMNS if c != "created_date"]))
    return widened.where(F.col("driver_name").isNull()).select(
        F.lit(T.RACE_RESULTS.name).alias("table_name"), F.lit("null_driver_name").alias("reason"), record.alias("record"), "file_date"
    )


def race_results_replayed(widened: DataFrame, clock: datetime | Column | None = None) -> DataFrame:
    """race_results after upserting every batch of ``widened`` in date order.

    The latest batch wins a (race_id, driver_name); within a batch the lowest
    result_id does.
    """
    named = widened.where(F.col("driver_name").isNotNull())
    last = last_by(named, ["race_id", "driver_name"], [F.col("file_date"), -F.col("result_id")])
    return last.withColumn("created_date", audit_time(clock)).select(*RACE_RESULT_COLUMNS)


def rows_of_last_touch(widened: DataFrame) -> DataFrame:
    """The rows behind each season's standings after every batch of ``widened`` in date order.

    A season is recomputed only when a batch has rows of it. Its standings thus rest on the rows that
    were stored then: a race that a later batch moves to another season still counts in the one it has
    left, until a batch touches that one again.
    """
    named = widened.where(F.col("driver_name").isNotNull())
    newest_first = Window.partitionBy("race_id", "driver_name").orderBy(F.desc("file_date"), "result_id")
    versions = named.withColumn("_until", F.lag("file_date").over(newest_first))
    versions = versions.where("_until IS NULL OR _until != file_date")  # one row per batch, the lowest id
    touched = versions.groupBy(F.col("race_year").alias("_season")).agg(F.max("file_date").alias("_touched"))
    stored = versions.join(touched, F.col("race_year").eqNullSafe(F.col("_season")))
    return stored.where("_until IS NULL OR _until > _touched").drop("_until", "_season", "_touched")


def touched_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """The distinct seasons of race_results rows last written by one batch."""
    return race_results.where(F.col("file_date") == F.lit(file_date)).select("race_year").distinct()


def affected_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Every race_results row, from any batch, in a season the batch touched.

    A semi join to the batch's seasons (at most one row per season).
    """
    return race_results.join(touched_seasons(race_results, file_date), "race_year", "left_semi").select(
        *RACE_RESULT_COLUMNS
    )


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Per season, driver name and nationality: total points, wins and rank.

    NULL names and nationalities group together; a NULL total ranks last.
    """
    grouped = race_results.groupBy("race_year", "driver_name", "driver_nationality").agg(
        F.sum("points").cast("double").alias("total_points"),
        wins("position").alias("wins"),
    )
    return season_rank(grouped).select(*T.DRIVER_STANDINGS.columns)


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Per season and team name: total points, wins and rank.

    Teams with distinct ids but one name form one group.
    """
    grouped = race_results.groupBy("race_year", "team").agg(
        F.sum("points").cast("double").alias("total_points"),
        wins("position").alias("wins"),
    )
    return season_rank(grouped).select(*T.CONSTRUCTOR_STANDINGS.columns)


def scored_results(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Top-ten finishes scored as ``11 - position``.

    Results with ``position <= 10`` (NULL fails) inner-joined to driver, team
    and race by id; circuits are not needed. Points are stored as INT,
    truncated toward zero. Carries ``file_date`` of the result row.
    """
    by = list(by)
    top = results.where(F.col("position") <= F.lit(10)).select(
        *by, "race_id", "driver_id", "constructor_id", "position", "points", "file_date", *carry
    )
    driver = drivers.select(*by, "driver_id", F.col("name").alias("driver_name"))
    team = constructors.select(*by, "constructor_id", F.col("name").alias("team_name"))
    race = races.select(*by, "race_id", "race_year")
    joined = (
        top.join(driver, [*by, "driver_id"], "inner")
        .join(team, [*by, "constructor_id"], "inner")
        .join(race, [*by, "race_id"], "inner")
    )
    return joined.select(
        "race_year",
        "team_name",
        "driver_id",
        "driver_name",
        "race_id",
        F.col("position").cast("int").alias("position"),
        points_as_int("points").alias("points"),
        position_score("position").alias("calculated_points"),
        "file_date",
        *carry,
    )


SCORE_COLUMNS = ["position", "points", "calculated_points"]
FIRST_COLUMNS = ["race_year", "team_name", "driver_name"]


def calculated_replayed(scored: DataFrame, clock: datetime | Column | None = None) -> DataFrame:
    """calculated_race_results after merging every batch of ``scored`` in date order.

    A key keeps the race_year, team_name and driver_name of the first batch
    that offered it and the scores of the last one; ``updated_date`` is set
    once a second batch offered it. Nothing is deleted. One aggregation.
    """
    now = audit_time(clock)
    merged = scored.groupBy("driver_id", "race_id").agg(
        F.min(F.struct("file_date", *FIRST_COLUMNS)).alias("_first"),
        F.max(F.struct("file_date", *SCORE_COLUMNS)).alias("_last"),
        F.count(F.lit(1)).alias("_offers"),
    )
    return merged.select(
        *[F.col(f"_first.{c}").alias(c) for c in ["race_year", "team_name"]],
        "driver_id",
        F.col("_first.driver_name").alias("driver_name"),
        "race_id",
        *[F.col(f"_last.{c}").alias(c) for c in SCORE_COLUMNS],
        now.alias("created_date"),
        F.when(F.col("_offers") > 1, now).cast("timestamp").alias("updated_date"),
    )


def rebuild_race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """The whole race_results table recomputed from current results and dimensions.

    Instead of batch by batch: every stored result joined to the latest
    snapshots; where rows share (race_id, driver_name), the latest
    ``file_date``, then the lowest ``result_id``, wins. No ``created_date``.
    """
    widened = widen_results(results, races, circuits, drivers, constructors)
    named = widened.where(F.col("driver_name").isNotNull())
    last = last_by(named, ["race_id", "driver_name"], [F.col("file_date"), -F.col("result_id")])
    return last.select(*[c for c in RACE_RESULT_COLUMNS if c != "created_date"])


def rescore_all_results(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """The top-ten scoring table rebuilt from current results in one pass.

    Unlike the incremental merge, a result corrected out of the top ten has
    no row and names are current. Where several current results share
    (driver_id, race_id), the latest ``file_date``, then lowest ``result_id``,
    counts.
    """
    scored = scored_results(results, races, drivers, constructors, carry=("result_id",))
    current = last_by(scored, ["driver_id", "race_id"], [F.col("file_date"), -F.col("result_id")])
    return current.drop("file_date", "result_id")
