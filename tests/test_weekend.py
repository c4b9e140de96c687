"""Reports over several feeds, forecasts, SQL views and whole-warehouse jobs."""

from __future__ import annotations

from threading import Barrier, Event

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from golden import BATCHES, write_feed_tables
from paddock import entrypoints as E
from paddock.operators.ranking import rank_by
from paddock.operators.storage import Warehouse
from paddock.plans import forecast, loading, views
from paddock.plans import tables as T
from paddock.plans import weekend_sql as W
from paddock.plans.replay import Replay
from paddock.sources.feed_tables import FeedTables
from test_oracle import compare

CASES = {
    "race_weekend_report": (E.race_weekend_report, W.RACE_WEEKEND_REPORT_SQL),
    "driver_standings_by_round": (E.driver_standings_by_round, W.DRIVER_STANDINGS_BY_ROUND_SQL),
    "teammate_comparison": (E.teammate_comparison, W.TEAMMATE_COMPARISON_SQL),
    "lap_chart": (E.lap_chart, W.LAP_CHART_SQL),
    "feed_disagreements": (E.feed_disagreements, W.FEED_DISAGREEMENTS_SQL),
    "dimension_history": (E.dimension_history, W.DIMENSION_HISTORY_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, tables):
    assert compare(spark, f"{data_dir()}/{tables}", *CASES[name])


def test_last_round_equals_the_final_standings(spark):
    folder = f"{data_dir()}/sf0.01"
    rounds = E.driver_standings_by_round(spark, folder)
    last = rounds.groupBy(F.col("race_year").alias("y")).agg(F.max("round").alias("n"))
    final = rounds.join(last, (F.col("race_year") == F.col("y")) & (F.col("round") == F.col("n"))).drop("round", "y", "n")
    assert sorted(map(str, final.collect())) == sorted(map(str, E.driver_standings(spark, folder).collect()))


def test_rank_by_equals_a_plain_count(spark):
    scores = [(s % 3 or None, None if s % 11 == 0 else float(s * 7 % 40) / 2, s % 2) for s in range(200)]
    df = spark.createDataFrame(scores, "season int, points double, wins int")
    for width in (0.5, 4, 1000):
        for season, points, wins, rank in rank_by(df, ["season"], ["points", "wins"], width).collect():
            mine = (-1.0 if points is None else points, wins)
            assert rank == 1 + sum(s == season and (-1.0 if p is None else p, w) > mine for s, p, w in scores)


def test_forecast_beats_the_constant_and_ignores_what_happens_later(spark):
    state = Replay(FeedTables(spark, f"{data_dir()}/sf0.1"))
    results, qualifying, races = (state.table(name) for name in ("results", "qualifying", "races"))
    rows = forecast.top_ten_forecast(results, qualifying, races).collect()
    share = results.join(races.where("race_year <= 2018"), "race_id").agg(F.avg(F.coalesce(F.col("position") <= 10, F.lit(False)).cast("int"))).first()[0]
    error = sum((r["probability"] - r["top_ten"]) ** 2 for r in rows) / len(rows)
    constant = sum((share - r["top_ten"]) ** 2 for r in rows) / len(rows)
    assert len(rows) > 1000 and error < constant * 0.9 and all(0 <= r["probability"] <= 1 for r in rows)

    later = races.where("race_year > 2018").select("race_id", F.lit(True).alias("later"))
    changed = results.join(later, "race_id", "left").withColumn("position", F.when(F.col("later"), 21 - F.col("position")).otherwise(F.col("position")))
    again = {(r["race_id"], r["driver_id"]): r["probability"] for r in forecast.top_ten_forecast(changed, qualifying, races).collect()}
    assert all(abs(again[r["race_id"], r["driver_id"]] - r["probability"]) < 1e-9 for r in rows)
    unknown = forecast.top_ten_forecast(results, qualifying, races, last_training_season=1900)
    assert {r[0] for r in unknown.select("probability").distinct().collect()} == {0.5}


def test_views_follow_later_batches_and_layers_can_be_emptied(spark, scratch):
    source, warehouse = FeedTables(spark, write_feed_tables(spark, f"{scratch}/feeds")), Warehouse(spark, f"{scratch}/warehouse")
    loading.seed(warehouse, source, BATCHES[1])
    counts = {r["view_name"]: r["row_count"] for r in views.create_analysis_views(warehouse, BATCHES[2], 1, 1).collect()}
    assert counts == {"v_dominant_drivers": 3, "v_dominant_teams": 2, "race_result_updated": 0}
    loading.load_batch(warehouse, source, BATCHES[2]).collect()
    assert spark.table("race_result_updated").count() == 2
    best = spark.sql("SELECT driver_name, total_races, driver_rank FROM v_dominant_drivers ORDER BY driver_rank LIMIT 1").first()
    assert tuple(best) == ("Cy Müller", 2, 1)

    expected = {spec.name: warehouse.read(spec).count() for spec in T.STORED_TABLES}
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/warehouse/processed/unknown/_write=half")
    removed = {r["table_name"]: r["rows_removed"] for r in loading.reset_layers(warehouse).collect()}
    assert removed == expected and loading.reset_layers(warehouse).count() == 0
    assert warehouse.tables("processed") == warehouse.tables("presentation") == []
    loading.load_batch(warehouse, source, BATCHES[1]).collect()
    assert warehouse.read(T.RESULTS).count() == 3


def test_steps_of_a_load_that_do_not_need_each_other_run_side_by_side(spark, scratch):
    source, warehouse = FeedTables(spark, write_feed_tables(spark, f"{scratch}/feeds")), Warehouse(spark, f"{scratch}/warehouse")
    pairs = [("staged:circuits", "staged:lap_times"), ("staged:race_results", "staged:calculated_race_results")]
    meeting = {step: barrier for pair in pairs for barrier in [Barrier(2, timeout=60)] for step in pair}
    # each step waits for the other of its pair; one after the other, the first would wait in vain
    loading.load_batch(warehouse, source, BATCHES[0], on_step=lambda step: meeting[step].wait() if step in meeting else None)
    again = Warehouse(spark, f"{scratch}/again")
    loading.seed(again, source, BATCHES[0])
    counts = loading.changed_rows(warehouse, {spec.name: again.read(spec) for spec in T.STORED_TABLES}).collect()
    assert len(counts) == 12 and all(r["changed_rows"] == 0 and r["rows"] == warehouse.read(T.TABLES[r["table_name"]]).count() for r in counts)
    other = {spec.name: again.read(spec).limit(0) for spec in T.STORED_TABLES}
    assert all(r["changed_rows"] == r["rows"] for r in loading.changed_rows(warehouse, other).collect())


def test_reports_do_not_wait_for_feeds_that_they_do_not_read(spark, scratch):
    source = FeedTables(spark, write_feed_tables(spark, f"{scratch}/feeds"))
    warehouse = Warehouse(spark, f"{scratch}/wh", sql_names=False)
    reported, in_time = Event(), []

    def on_step(step: str) -> None:
        if step == "staged:lap_times":
            in_time.append(reported.wait(60))
        elif step == "refreshed:driver_standings":
            reported.set()

    loading.load_batch(warehouse, source, BATCHES[0], on_step=on_step)
    assert in_time == [True]


def test_batches_are_taken_back_whole_and_can_be_loaded_again(spark, scratch):
    source, warehouse = FeedTables(spark, write_feed_tables(spark, f"{scratch}/feeds")), Warehouse(spark, f"{scratch}/warehouse")

    def rows(spec):
        return sorted(map(str, warehouse.read(spec).collect()))

    loading.load_batch(warehouse, source, BATCHES[0]).collect()
    before = {spec.name: rows(spec) for spec in T.STORED_TABLES}
    for batch in BATCHES[1:3]:
        loading.load_batch(warehouse, source, batch).collect()
    counts = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in loading.roll_back_batches(warehouse, BATCHES[1]).collect()}
    assert counts["results"] == (10, 5) and len(counts) == 12
    assert {spec.name: rows(spec) for spec in T.STORED_TABLES} == before
    loading.load_batch(warehouse, source, BATCHES[1]).collect()
    assert warehouse.read(T.RESULTS).count() == 8


def test_a_season_that_a_race_has_left_keeps_its_standings(spark, scratch):
    folder = write_feed_tables(spark, f"{scratch}/feeds")
    # race 2 is moved from 2021 to 2020 in the last batch, for the test; only race 3 could touch 2021 again
    moved = (F.col("raceId") == 2) & (F.col("file_date") == BATCHES[3])
    races = spark.read.parquet(f"{folder}/races.parquet").withColumn("year", F.when(moved, 2020).otherwise(F.col("year")))
    races.write.parquet(f"{scratch}/moved/races.parquet")
    for name in ("circuits", "constructors", "drivers", "pit_stops", "lap_times", "qualifying"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch}/moved/{name}.parquet")
    late = (F.col("file_date") == BATCHES[3]) & (F.col("raceId") == 3)
    spark.read.parquet(f"{folder}/results.parquet").where(~late).write.parquet(f"{scratch}/moved/results.parquet")
    source, warehouse = FeedTables(spark, f"{scratch}/moved"), Warehouse(spark, f"{scratch}/warehouse")
    for batch in BATCHES:
        loading.load_batch(warehouse, source, batch).collect()
    replay = Replay(source)
    for spec in (T.DRIVER_STANDINGS, T.CONSTRUCTOR_STANDINGS):
        stored = sorted(map(str, warehouse.read(spec).collect()))
        assert stored == sorted(map(str, replay.table(spec.name).collect()))
    points = {r["driver_name"]: r["total_points"] for r in warehouse.read(T.DRIVER_STANDINGS).where("race_year = 2021").collect()}
    assert points["Bo Lind"] == 25.0  # race 2 still counts in the season that it has left
