"""Lap charts, versions of snapshot tables, feed checks and strengths on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.plans import history, quality, strength


def test_versions_end_when_a_row_changes_or_is_absent(spark):
    # made-up snapshots: id 1 changes and changes back, id 2 is absent from the second batch, id 3 is always null
    rows = [(1, "a", "d1"), (1, "b", "d2"), (1, "a", "d3"), (1, "a", "d4"), (2, "x", "d1"), (2, "x", "d3"), (3, None, "d1"), (3, None, "d2"), (3, None, "d3")]
    snapshots = spark.createDataFrame(rows, "id bigint, name string, file_date string")
    found = {tuple(r) for r in history.versions(snapshots, "id", ["d1", "d2", "d3", "d4"]).collect()}
    assert found == {
        (1, "a", "d1", "d2"), (1, "b", "d2", "d3"), (1, "a", "d3", None),
        (2, "x", "d1", "d2"), (2, "x", "d3", "d4"), (3, None, "d1", "d4"),
    }
    assert history.versions(snapshots.where("false"), "id", []).count() == 0


def test_every_feed_check_finds_its_disagreement(spark):
    # made-up feeds of race 1; race 2 has no lap times, so its laps cannot be checked
    results = spark.createDataFrame(
        [(1, 1, 1, 5, 2), (2, 1, 2, 5, 1), (3, 1, 3, 5, None), (4, 2, 1, 5, 9)], "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, laps int"
    ).withColumn("file_date", F.lit("d1"))
    times = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 4, 1)], "race_id bigint, driver_id bigint, lap int")
    stops = spark.createDataFrame([(1, 2, 3), (1, 4, 1), (1, 3, 8)], "race_id bigint, driver_id bigint, lap int")
    starts = spark.createDataFrame([(1, 1, 1, 6), (2, 1, 2, None), (3, 1, None, 5)], "qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint").withColumn("file_date", F.lit("d1"))
    found = {tuple(r) for r in quality.feed_disagreements(results, times, stops, starts).collect()}
    assert found == {(1, 4, "no_result", None, 2), (1, 1, "laps", 2, 1), (1, 2, "late_stop", 1, 3), (1, 1, "team", 5, 6)}


@pytest.mark.parametrize("n", [0, 1, 2000])
def test_strengths_equal_the_exact_least_squares_solution(spark, n):
    rng = np.random.default_rng(4)  # made-up results: some drivers and cars are seen often, some once
    rows = [(i, i // 20, int(rng.zipf(1.5)) % 60, int(rng.integers(12)), int(rng.integers(1, 21)) if i % 9 else None) for i in range(n)]
    rows = list({(r[1], r[2]): r for r in reversed(rows)}.values())
    results = spark.createDataFrame(rows, "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, position int").withColumn("file_date", F.lit("d1"))
    races = spark.range(100).select(F.col("id").alias("race_id"), F.when(F.col("id") >= 20, F.expr("int(id / 20)")).alias("race_year"))
    drivers = spark.range(60).select(F.col("id").alias("driver_id"), F.lit("A").alias("name"))
    teams = spark.range(11).select(F.col("id").alias("constructor_id"), F.lit(None).cast("string").alias("name"))  # team 11 is unknown
    got = {(r["kind"], r["id"], r["race_year"]): (r["results"], r["expected_score"]) for r in strength.driver_and_car_strength(results, races, drivers, teams).collect()}

    known = [r for r in rows if r[3] < 11]
    levels = [(("driver", r[2], None), ("car", r[3], r[1] // 20 or None)) for r in known]
    names = sorted({level for pair in levels for level in pair}, key=str)
    assert set(got) == set(names)
    if known:
        score = np.array([11.0 - r[4] if r[4] and r[4] <= 10 else 0.0 for r in known])
        seen = np.array([[name in pair for name in names] for pair in levels], dtype=float)
        exact = np.linalg.solve(seen.T @ seen + 10 * np.eye(len(names)), seen.T @ (score - score.mean())) + score.mean()
        assert max(abs(got[name][1] - value) for name, value in zip(names, exact)) < 1e-4
        assert [got[name][0] for name in names] == seen.sum(axis=0).tolist()


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lap_times_are_read_once_for_feed_disagreements(spark):
    times = spark.range(77).selectExpr("1L AS race_id", "id % 7 AS driver_id")
    stops = spark.range(1).selectExpr("1L AS race_id", "1L AS driver_id", "2 AS lap")
    starts = spark.range(1).selectExpr("id AS qualify_id", "1L AS race_id", "1L AS driver_id", "5L AS constructor_id", "'2021-01-03' AS file_date")
    ends = spark.range(8).selectExpr("id AS result_id", "1L AS race_id", "id AS driver_id", "11 AS laps", "5L AS constructor_id", "'2021-01-03' AS file_date")
    found = quality.feed_disagreements(ends, times, stops, starts)
    assert _plan(found).count("Range (0, 77,") == 1
    assert [tuple(r) for r in found.collect()] == [(1, 7, "laps", 11, 0)]
