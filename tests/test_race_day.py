"""Race-day reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

from paddock.plans import race_day


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _dimensions(spark):
    races = spark.createDataFrame([(1, 2020), (2, 2020), (3, None)], "race_id long, race_year int")
    drivers = spark.createDataFrame([(7, "Ann"), (8, None), (9, "Bo")], "driver_id long, name string")
    return races, drivers


def test_qualifying_to_finish_takes_the_latest_rows(spark):
    races, drivers = _dimensions(spark)
    schema = "{} long, race_id long, driver_id long, position int, file_date string"
    start = spark.createDataFrame([(1, 1, 7, 5, "a"), (3, 1, 7, 6, "b"), (2, 1, 7, 4, "b"), (4, 3, 8, 1, "a"), (5, 9, 7, 1, "a")], schema.format("qualify_id"))
    finish = spark.createDataFrame([(1, 1, 7, 1, "a"), (2, 3, 8, None, "a"), (3, 9, 7, 1, "a"), (4, 2, 9, 1, "a")], schema.format("result_id"))
    assert _rows(race_day.qualifying_to_finish(start, finish, races, drivers)) == [(1, 7, 2020, "Ann", 4, 1, 3), (3, 8, None, None, 1, None, None)]


def test_fastest_lap_leaders_share_ties_and_skip_unknown_drivers(spark):
    races, drivers = _dimensions(spark)
    laps = [(1, 7, 90), (1, 8, 90), (1, 9, 95), (2, 7, 80), (2, 9, 81), (3, 9, 70), (3, 5, 60), (4, 9, 1), (1, 7, None)]
    got = _rows(race_day.fastest_lap_leaders(spark.createDataFrame(laps, "race_id long, driver_id long, milliseconds int"), races, drivers))
    assert got == [(2020, 7, "Ann", 2, 80, 1), (2020, 8, None, 1, 90, 2)]


def test_pit_stop_trend_has_exact_medians(spark):
    races, _ = _dimensions(spark)
    stops = [(1, 20), (1, 31), (2, 900), (2, 30), (2, None), (3, None), (4, 5)]
    got = _rows(race_day.pit_stop_trend(spark.createDataFrame(stops, "race_id long, milliseconds int"), races))
    assert got == [(2020, 5, 30.5, 900), (None, 1, None, None)]
