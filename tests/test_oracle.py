"""Each report over the shared feed tables, against its expected-result SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from conftest import data_dir
from paddock import entrypoints as E
from paddock.plans import analyses_sql as A
from paddock.plans import quality_sql as Q
from paddock.plans import replay_sql as R
from paddock.plans.tables import AUDIT_COLUMNS
from paddock.sources.feeds import FEEDS

CASES = {
    "circuits": (E.circuits, R.CIRCUITS_NOW_SQL),
    "races": (E.races, R.RACES_NOW_SQL),
    "constructors": (E.constructors, R.CONSTRUCTORS_NOW_SQL),
    "drivers": (E.drivers, R.DRIVERS_NOW_SQL),
    "results": (E.results, R.RESULTS_NOW_SQL),
    "pit_stops": (E.pit_stops, R.PIT_STOPS_NOW_SQL),
    "lap_times": (E.lap_times, R.LAP_TIMES_NOW_SQL),
    "qualifying": (E.qualifying, R.QUALIFYING_NOW_SQL),
    "race_results": (E.race_results, R.RACE_RESULTS_NOW_SQL),
    "affected_seasons": (E.affected_seasons, Q.AFFECTED_SEASONS_SQL),
    "driver_standings": (E.driver_standings, R.DRIVER_STANDINGS_SQL),
    "constructor_standings": (E.constructor_standings, R.CONSTRUCTOR_STANDINGS_SQL),
    "calculated_race_results": (E.calculated_race_results, R.CALCULATED_NOW_SQL),
    "dominant_drivers": (E.dominant_drivers, A.DOMINANT_DRIVERS_SQL),
    "dominant_teams": (E.dominant_teams, A.DOMINANT_TEAMS_SQL),
    "dominant_drivers_period": (E.dominant_drivers_period, A.DOMINANT_DRIVERS_PERIOD_SQL),
    "dominant_teams_period": (E.dominant_teams_period, A.DOMINANT_TEAMS_PERIOD_SQL),
    "ranked_drivers": (E.ranked_drivers, A.RANKED_DRIVERS_SQL),
    "ranked_teams": (E.ranked_teams, A.RANKED_TEAMS_SQL),
    "top_drivers_by_season": (E.top_drivers_by_season, A.TOP_DRIVERS_BY_SEASON_SQL),
    "top_teams_by_season": (E.top_teams_by_season, A.TOP_TEAMS_BY_SEASON_SQL),
    "dominant_drivers_by_decade": (E.dominant_drivers_by_decade, A.DOMINANT_DRIVERS_BY_DECADE_SQL),
    "dominant_teams_by_decade": (E.dominant_teams_by_decade, A.DOMINANT_TEAMS_BY_DECADE_SQL),
    "results_duplicate_keys": (E.results_duplicate_keys, Q.RESULTS_DUPLICATE_KEYS_SQL),
    "rows_per_race": (E.rows_per_race, Q.ROWS_PER_RACE_SQL),
    "standings_rows_per_season": (E.standings_rows_per_season, Q.STANDINGS_ROWS_PER_SEASON_SQL),
    "season_leaders": (E.season_leaders, Q.SEASON_LEADERS_SQL),
    "team_season_leaders": (E.team_season_leaders, Q.TEAM_SEASON_LEADERS_SQL),
    "orphan_results": (E.orphan_results, Q.ORPHAN_RESULTS_SQL),
    "stale_calculated_results": (E.stale_calculated_results, Q.STALE_CALCULATED_RESULTS_SQL),
    "name_collisions": (E.name_collisions, Q.NAME_COLLISIONS_SQL),
    "batch_change_counts": (E.batch_change_counts, Q.BATCH_CHANGE_COUNTS_SQL),
    "quarantine_counts": (E.quarantine_counts, Q.QUARANTINE_COUNTS_SQL),
    "calculated_merge_counts": (E.calculated_merge_counts, Q.CALCULATED_MERGE_COUNTS_SQL),
    "lap_time_summary": (E.lap_time_summary, Q.LAP_TIME_SUMMARY_SQL),
    "pit_stop_summary": (E.pit_stop_summary, Q.PIT_STOP_SUMMARY_SQL),
    "rebuild_race_results": (E.rebuild_race_results, Q.REBUILD_RACE_RESULTS_SQL),
    "rescore_all_results": (E.rescore_all_results, Q.RESCORE_ALL_RESULTS_SQL),
}


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if hasattr(value, "isoformat"):
        return str(value)[:19]
    return value


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


#: With the usual thresholds the small tables leave no driver or team; these let most of them pass.
LOW = {
    "dominant_drivers": (E.dominant_drivers, A.dominant_sql("driver_name", 3), {"min_races": 3}),
    "dominant_drivers_period": (E.dominant_drivers_period, A.periods_sql("driver_name", 2), {"min_races": 2}),
    "dominant_teams_period": (E.dominant_teams_period, A.periods_sql("team_name", 2), {"min_races": 2}),
    "ranked_drivers": (E.ranked_drivers, A.ranked_sql("driver_name", "driver_rank", 3), {"min_races": 3}),
    "top_drivers_by_season": (E.top_drivers_by_season, A.top_by_season_sql("driver_name", 3, 7), {"min_races": 3, "k": 7}),
    "dominant_drivers_by_decade": (E.dominant_drivers_by_decade, A.by_decade_sql("driver_name", 2), {"min_races": 2}),
    "dominant_teams_by_decade": (E.dominant_teams_by_decade, A.by_decade_sql("team_name", 2), {"min_races": 2}),
}


@pytest.mark.parametrize("name", sorted(LOW))
def test_analyses_with_low_thresholds(spark, name):
    job, sql, parameters = LOW[name]
    assert compare(spark, f"{data_dir()}/sf0.01", lambda *where: job(*where, **parameters), sql)


def compare(spark, folder, job, sql):
    """Rows of a job, which must be those of its SQL."""
    df = job(spark, folder)
    cols = [c for c in df.columns if c not in AUDIT_COLUMNS]
    got = _sorted([tuple(_norm(r[c]) for c in cols) for r in df.collect()])
    res = _duck(folder).execute(sql)
    names = [d[0] for d in res.description]
    keep = [i for i, c in enumerate(names) if c in cols]
    assert [names[i] for i in keep] == cols
    want = _sorted([tuple(_norm(r[i]) for i in keep) for r in res.fetchall()])
    assert got == want
    return got


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql_sf001(spark, name):
    compare(spark, f"{data_dir()}/sf0.01", *CASES[name])


@pytest.mark.parametrize(
    "name",
    ["results", "lap_times", "race_results", "driver_standings", "calculated_race_results",
     "quarantine_counts", "orphan_results", "name_collisions", "batch_change_counts"],
)
def test_matches_expected_sql_on_odd_rows(spark, name):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    compare(spark, f"{data_dir()}/odd", *CASES[name])
