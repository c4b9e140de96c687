"""Ready-made jobs over a folder of feed tables: ``job(spark, feeds_dir) -> DataFrame``.

``feeds_dir`` holds one Parquet table per raw feed (``circuits.parquet``,
``races.parquet``, ...), each with every weekly batch and its ``file_date``.
The jobs here read it, rebuild the warehouse state they need and return a
DataFrame; nothing is collected. Reports and checks use the single-pass
replay of all batches (:class:`paddock.plans.replay.Replay`). Reporting tables
are written to a warehouse of their own and read from there, like the tables
that the loading jobs in :mod:`paddock.plans.loading` keep.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import audit_time
from paddock.operators import fs
from paddock.operators.storage import Warehouse
from paddock.plans import analyses, forecast, history, laps, loading, quality, race_day, reports, strength, views, weekend
from paddock.plans.analyses import DRIVER, TEAM
from paddock.plans import tables as T
from paddock.plans.replay import Replay
from paddock.sources.feed_tables import FeedTables
from paddock.plans.tables import STORED_TABLES, TABLE_OF_FEED
from paddock.sources.feeds import FACT_FEEDS, FEEDS, SNAPSHOT


def _replay(spark: SparkSession, feeds_dir: str, upto: str | None = None) -> Replay:
    return Replay(FeedTables(spark, feeds_dir), upto=upto)


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """An empty warehouse under ``spark.checkpoint.dir`` for one run of a job."""
    return Warehouse(spark, f"{fs.scratch_root(spark)}/paddock/{name}-{uuid.uuid4().hex[:12]}", sql_names=False)


def _stored(rows: DataFrame, spec: T.TableSpec) -> DataFrame:
    """``rows`` as the whole new content of a stored table."""
    warehouse = fresh_warehouse(rows.sparkSession, spec.name)
    warehouse.overwrite(rows, spec)
    return warehouse.read(spec)


def latest_batch(spark: SparkSession, feeds_dir: str) -> str:
    """The newest batch date present in any feed."""
    return FeedTables(spark, feeds_dir).batch_dates()[-1]


# -- processed layer (state after every batch) --------------------------------


def circuits(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _replay(spark, feeds_dir).snapshot("circuits")


def races(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _replay(spark, feeds_dir).snapshot("races")


def constructors(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _replay(spark, feeds_dir).snapshot("constructors")


def drivers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _replay(spark, feeds_dir).snapshot("drivers")


def results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _replay(spark, feeds_dir).fact("results")


def pit_stops(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _replay(spark, feeds_dir).fact("pit_stops")


def lap_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _replay(spark, feeds_dir).fact("lap_times")


def qualifying(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _replay(spark, feeds_dir).fact("qualifying")


# -- presentation layer --------------------------------------------------------


def race_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _stored(_replay(spark, feeds_dir).race_results, T.RACE_RESULTS)


def affected_seasons(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """race_results rows in the seasons the newest batch touched."""
    replay = _replay(spark, feeds_dir)
    return reports.affected_seasons(replay.race_results, latest_batch(spark, feeds_dir))


def driver_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _stored(_replay(spark, feeds_dir).driver_standings, T.DRIVER_STANDINGS)


def constructor_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _stored(_replay(spark, feeds_dir).constructor_standings, T.CONSTRUCTOR_STANDINGS)


def calculated_race_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _stored(_replay(spark, feeds_dir).calculated_race_results, T.CALCULATED_RACE_RESULTS)


def season_leaders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.season_leaders(_replay(spark, feeds_dir).driver_standings)


def team_season_leaders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.team_season_leaders(_replay(spark, feeds_dir).constructor_standings)


# -- analyses -------------------------------------------------------------------


def _scored(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _replay(spark, feeds_dir).calculated_race_results


def dominant_drivers(spark: SparkSession, feeds_dir: str, min_races: int | None = None) -> DataFrame:
    return analyses.dominant(_scored(spark, feeds_dir), DRIVER, min_races)


def dominant_teams(spark: SparkSession, feeds_dir: str, min_races: int | None = None) -> DataFrame:
    return analyses.dominant(_scored(spark, feeds_dir), TEAM, min_races)


def dominant_drivers_period(spark: SparkSession, feeds_dir: str, periods=analyses.DEFAULT_PERIODS, min_races: int | None = None) -> DataFrame:
    return analyses.dominant_in_periods(_scored(spark, feeds_dir), DRIVER, periods, min_races)


def dominant_teams_period(spark: SparkSession, feeds_dir: str, periods=analyses.DEFAULT_PERIODS, min_races: int | None = None) -> DataFrame:
    return analyses.dominant_in_periods(_scored(spark, feeds_dir), TEAM, periods, min_races)


def ranked_drivers(spark: SparkSession, feeds_dir: str, min_races: int | None = None) -> DataFrame:
    return analyses.ranked(_scored(spark, feeds_dir), DRIVER, min_races)


def ranked_teams(spark: SparkSession, feeds_dir: str, min_races: int | None = None) -> DataFrame:
    return analyses.ranked(_scored(spark, feeds_dir), TEAM, min_races)


def top_drivers_by_season(spark: SparkSession, feeds_dir: str, k: int | None = None, min_races: int | None = None) -> DataFrame:
    return analyses.top_by_season(_scored(spark, feeds_dir), DRIVER, k, min_races)


def top_teams_by_season(spark: SparkSession, feeds_dir: str, k: int | None = None, min_races: int | None = None) -> DataFrame:
    return analyses.top_by_season(_scored(spark, feeds_dir), TEAM, k, min_races)


def dominant_drivers_by_decade(spark: SparkSession, feeds_dir: str, min_races: int | None = None) -> DataFrame:
    return analyses.dominant_by_decade(_scored(spark, feeds_dir), DRIVER, min_races)


def dominant_teams_by_decade(spark: SparkSession, feeds_dir: str, min_races: int | None = None) -> DataFrame:
    return analyses.dominant_by_decade(_scored(spark, feeds_dir), TEAM, min_races)


# -- checks -----------------------------------------------------------------------


def results_duplicate_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.results_duplicate_keys(_replay(spark, feeds_dir).fact("results"))


def rows_per_race(spark: SparkSession, feeds_dir: str) -> DataFrame:
    replay = _replay(spark, feeds_dir)
    return quality.rows_per_race(replay.fact("results"), replay.race_results)


def standings_rows_per_season(spark: SparkSession, feeds_dir: str) -> DataFrame:
    replay = _replay(spark, feeds_dir)
    return quality.standings_rows_per_season(replay.driver_standings, replay.constructor_standings)


def orphan_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    replay = _replay(spark, feeds_dir)
    return quality.orphan_results(
        replay.fact("results"),
        replay.snapshot("races"),
        replay.snapshot("circuits"),
        replay.snapshot("drivers"),
        replay.snapshot("constructors"),
    )


def stale_calculated_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    replay = _replay(spark, feeds_dir)
    return quality.stale_calculated_results(replay.calculated_race_results, replay.fact("results"))


def name_collisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    source = FeedTables(spark, feeds_dir)
    newest = latest_batch(spark, feeds_dir)
    return quality.name_collisions(source.batch("drivers", newest), source.batch("constructors", newest))


def batch_change_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    replay = _replay(spark, feeds_dir)
    parts = [
        quality.change_counts(replay.loaded(feed.name), TABLE_OF_FEED[feed.name].key, feed.name)
        for feed in FACT_FEEDS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantine_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows set aside per feed, batch and reason, counted over the stored quarantine table."""
    warehouse = fresh_warehouse(spark, "quarantine")
    loading.quarantine_history(warehouse, _replay(spark, feeds_dir), list(FEEDS))
    return warehouse.read(T.QUARANTINE).groupBy("table_name", "file_date", "reason").agg(F.count("*").alias("rows"))


def calculated_merge_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    replay = _replay(spark, feeds_dir)
    dates = None
    for name in ("results", "races", "drivers", "constructors"):
        d = replay.raw(name).select("file_date").distinct()
        dates = d if dates is None else dates.unionByName(d)
    return quality.merge_counts(replay.scored, dates.where(F.col("file_date").isNotNull()))


def lap_time_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.lap_time_summary(_replay(spark, feeds_dir).fact("lap_times"))


def pit_stop_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.pit_stop_summary(_replay(spark, feeds_dir).fact("pit_stops"))


def rebuild_race_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    replay = _replay(spark, feeds_dir)
    feeds = ("results", "races", "circuits", "drivers", "constructors")
    rebuilt = reports.rebuild_race_results(*map(replay.table, feeds)).withColumn("created_date", audit_time())
    return _stored(rebuilt, T.RACE_RESULTS).drop("created_date")


def rescore_all_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    replay = _replay(spark, feeds_dir)
    feeds = ("results", "races", "drivers", "constructors")
    stamps = {"created_date": audit_time(), "updated_date": F.lit(None)}
    rescored = reports.rescore_all_results(*map(replay.table, feeds)).withColumns(stamps)
    return _stored(rescored, T.CALCULATED_RACE_RESULTS).drop(*stamps)


# -- loading jobs that write a warehouse in the shared scratch folder -------------


def _ingest(spark: SparkSession, feeds_dir: str, feed_name: str, file_date: str | None = None) -> DataFrame:
    """Load one batch of a feed, by default the newest, on top of the state the earlier batches left.

    A snapshot feed replaces its table, so only that batch is read. For a fact feed the
    earlier state is written in one pass (backfill) first. Then the weekly job runs for
    the batch: validate, quarantine, replace or upsert. Returns the stored table.
    """
    source = FeedTables(spark, feeds_dir)
    spec = TABLE_OF_FEED[feed_name]
    file_date = file_date or source.batch_dates([feed_name])[-1]
    warehouse = fresh_warehouse(spark, f"ingest-{feed_name}")
    warehouse.create_layers()
    earlier = loading.previous_batch(source, file_date) if FEEDS[feed_name].kind != SNAPSHOT else None
    if earlier is not None:
        replay = Replay(source, upto=earlier)
        warehouse.overwrite(replay.table(feed_name), spec)
        loading.quarantine_history(warehouse, replay, [feed_name])
    loading.ingest_feed(warehouse, source, feed_name, file_date)
    return warehouse.read(spec)


def ingest_circuits(spark: SparkSession, feeds_dir: str, file_date: str | None = None) -> DataFrame:
    return _ingest(spark, feeds_dir, "circuits", file_date)


def ingest_races(spark: SparkSession, feeds_dir: str, file_date: str | None = None) -> DataFrame:
    return _ingest(spark, feeds_dir, "races", file_date)


def ingest_constructors(spark: SparkSession, feeds_dir: str, file_date: str | None = None) -> DataFrame:
    return _ingest(spark, feeds_dir, "constructors", file_date)


def ingest_drivers(spark: SparkSession, feeds_dir: str, file_date: str | None = None) -> DataFrame:
    return _ingest(spark, feeds_dir, "drivers", file_date)


def ingest_results(spark: SparkSession, feeds_dir: str, file_date: str | None = None) -> DataFrame:
    return _ingest(spark, feeds_dir, "results", file_date)


def ingest_pit_stops(spark: SparkSession, feeds_dir: str, file_date: str | None = None) -> DataFrame:
    return _ingest(spark, feeds_dir, "pit_stops", file_date)


def ingest_lap_times(spark: SparkSession, feeds_dir: str, file_date: str | None = None) -> DataFrame:
    return _ingest(spark, feeds_dir, "lap_times", file_date)


def ingest_qualifying(spark: SparkSession, feeds_dir: str, file_date: str | None = None) -> DataFrame:
    return _ingest(spark, feeds_dir, "qualifying", file_date)


def load_batch(spark: SparkSession, feeds_dir: str, file_date: str | None = None) -> DataFrame:
    """The weekly job for one batch, by default the newest, on top of the earlier batches' state."""
    source = FeedTables(spark, feeds_dir)
    file_date = file_date or source.batch_dates()[-1]
    warehouse = fresh_warehouse(spark, "load-batch")
    earlier = loading.previous_batch(source, file_date)
    if earlier is not None:
        loading.seed(warehouse, source, earlier)
    return loading.load_batch(warehouse, source, file_date)


def rebuild_all_batches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Reset both layers and load every batch oldest first with the weekly job."""
    return loading.rebuild_all_batches(fresh_warehouse(spark, "rebuild"), FeedTables(spark, feeds_dir))


def reset_layers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Empty a warehouse that holds every batch: the deleted tables and their rows."""
    source = FeedTables(spark, feeds_dir)
    warehouse = fresh_warehouse(spark, "reset")
    loading.seed(warehouse, source, source.batch_dates()[-1])
    return loading.reset_layers(warehouse)


def roll_back_batches(spark: SparkSession, feeds_dir: str, file_date: str | None = None) -> DataFrame:
    """Take back the batches from ``file_date`` on, by default the newest, from a warehouse that holds all."""
    source = FeedTables(spark, feeds_dir)
    dates = source.batch_dates()
    file_date = file_date or dates[-1]
    warehouse = fresh_warehouse(spark, "roll-back")
    earlier = loading.previous_batch(source, file_date)
    if earlier is not None:
        loading.seed(warehouse, source, earlier)
    warehouse.create_layers()
    for later in dates[dates.index(file_date):]:
        loading.apply_batch(warehouse, source, later)
    return loading.roll_back_batches(warehouse, file_date)


def table_columns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Columns, types and storage split of the twelve stored tables after all batches."""
    source = FeedTables(spark, feeds_dir)
    warehouse = fresh_warehouse(spark, "describe")
    loading.seed(warehouse, source, source.batch_dates()[-1])
    parts = [warehouse.describe(spec) for spec in STORED_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -- race-day reports -------------------------------------------------------------


def qualifying_to_finish(spark: SparkSession, feeds_dir: str) -> DataFrame:
    state = _replay(spark, feeds_dir)
    return race_day.qualifying_to_finish(*map(state.table, ("qualifying", "results", "races", "drivers")))


def fastest_lap_leaders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    state = _replay(spark, feeds_dir)
    return race_day.fastest_lap_leaders(*map(state.table, ("lap_times", "races", "drivers")))


def pit_stop_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    state = _replay(spark, feeds_dir)
    return race_day.pit_stop_trend(state.table("pit_stops"), state.table("races"))


# -- reports over several feeds -----------------------------------------------------


def race_weekend_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Result, qualifying, laps and pit stops per race and driver, written as a presentation table."""
    state = _replay(spark, feeds_dir)
    feeds = ("results", "qualifying", "lap_times", "pit_stops", "races", "drivers", "constructors")
    return _stored(weekend.race_weekend_report(*map(state.table, feeds)), T.RACE_WEEKENDS)


def driver_standings_by_round(spark: SparkSession, feeds_dir: str) -> DataFrame:
    state = _replay(spark, feeds_dir)
    return weekend.driver_standings_by_round(state.race_results, state.table("races"))


def teammate_comparison(spark: SparkSession, feeds_dir: str) -> DataFrame:
    state = _replay(spark, feeds_dir)
    return weekend.teammate_comparison(*map(state.table, ("results", "races", "drivers", "constructors")))


def top_ten_forecast(spark: SparkSession, feeds_dir: str, last_training_season: int = forecast.LAST_TRAINING_SEASON) -> DataFrame:
    state = _replay(spark, feeds_dir)
    return forecast.top_ten_forecast(*map(state.table, ("results", "qualifying", "races")), last_training_season)


def lap_chart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Elapsed time, gap and stint per race, driver and lap, written as a presentation table."""
    state = _replay(spark, feeds_dir)
    return _stored(laps.stored_by_race(laps.lap_chart(state.table("lap_times"), state.table("pit_stops"))), T.LAP_CHART)


def dimension_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every version of circuits, teams, drivers and races; one history table each is written."""
    state, warehouse = _replay(spark, feeds_dir), fresh_warehouse(spark, "history")
    parts = []
    for spec in T.SNAPSHOT_TABLES:
        (key,), kept = spec.key, T.history_of(spec)
        warehouse.overwrite(history.versions(state.loaded(spec.name), key, state.index[spec.name]), kept)
        parts.append(warehouse.read(kept).select(F.lit(spec.name).alias("table_name"), F.col(key).alias("id"), "name", "valid_from", "valid_to"))
    return reduce(DataFrame.unionByName, parts)


def driver_and_car_strength(spark: SparkSession, feeds_dir: str, penalty: float = strength.PENALTY) -> DataFrame:
    state = _replay(spark, feeds_dir)
    return strength.driver_and_car_strength(*map(state.table, ("results", "races", "drivers", "constructors")), penalty)


def feed_disagreements(spark: SparkSession, feeds_dir: str) -> DataFrame:
    state = _replay(spark, feeds_dir)
    return quality.feed_disagreements(*map(state.table, ("results", "lap_times", "pit_stops", "qualifying")))


def analysis_views(
    spark: SparkSession, feeds_dir: str, file_date: str = views.FIRST_BATCH, min_driver_races: int | None = None, min_team_races: int | None = None
) -> DataFrame:
    """Three named SQL views over a warehouse that holds every batch, with their row counts."""
    source, warehouse = FeedTables(spark, feeds_dir), fresh_warehouse(spark, "views")
    used = (T.RESULTS, T.RACES, T.DRIVERS, T.CONSTRUCTORS, T.CALCULATED_RACE_RESULTS)
    loading.seed(warehouse, source, source.batch_dates()[-1], specs=used)
    return views.create_analysis_views(warehouse, file_date, min_driver_races, min_team_races)
