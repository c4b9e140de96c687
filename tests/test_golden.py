"""The weekly job, batch by batch, against hand-computed states and the replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from golden import BATCHES, write_feed_tables
from paddock.operators.storage import Warehouse
from paddock.plans import analyses, loading
from paddock.plans import tables as T
from paddock.plans.replay import Replay
from paddock.sources.feed_tables import FeedTables

# Rows after each batch: results, race_results, calculated_race_results.
EXPECTED_ROWS = {
    "2021-03-21": (5, 4, 4),
    "2021-03-28": (8, 7, 6),
    "2021-04-04": (10, 9, 8),
    "2021-04-11": (10, 9, 8),
}
# Season 2021 standings after each batch: name -> (points, wins, rank).
EXPECTED_2021_DRIVERS = {
    "2021-03-21": {},
    "2021-03-28": {"Ana Reyes": (25.0, 1, 1), "Bo Lind": (18.0, 0, 2), "Cy Müller": (0.0, 0, 3)},
    "2021-04-04": {"Ana Reyes": (25.0, 1, 1), "Bo Lind": (25.0, 0, 2), "Cy Müller": (13.5, 1, 3)},
    "2021-04-11": {"Ana Reyes": (25.0, 1, 1), "Bo Lind": (15.0, 0, 2), "Cy Müller": (13.5, 1, 3)},
}
EXPECTED_2021_TEAMS = {
    "2021-03-21": {},
    "2021-03-28": {"Arrow": (25.0, 1, 1), "Bolt": (18.0, 0, 2)},
    "2021-04-04": {"Bolt": (38.5, 1, 1), "Arrow": (25.0, 1, 2)},
    "2021-04-11": {"Bolt": (28.5, 1, 1), "Arrow": (25.0, 1, 2)},
}
EXPECTED_2020_DRIVERS = {
    "Ana Reyes": (10.0, 1, 1), "Bo Lind": (4.5, 0, 2), "Cy Müller": (4.5, 0, 2), "Di Okafor": (0.0, 0, 4)
}
EXPECTED_2020_TEAMS = {"Arrow": (10.0, 1, 1), "Bolt": (9.0, 0, 2)}


def _standings(df, name_col, season):
    return {
        r[name_col]: (r["total_points"], r["wins"], r["rank"])
        for r in df.where(F.col("race_year") == season).collect()
    }


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = spark.conf.get("spark.checkpoint.dir")
    feeds = write_feed_tables(spark, f"{root}/golden-feeds-{tmp_path_factory.mktemp('g').name}")
    source = FeedTables(spark, feeds)
    warehouse = Warehouse(spark, f"{root}/golden-wh-{tmp_path_factory.mktemp('w').name}")
    states = {}
    for d in BATCHES:
        loading.load_batch(warehouse, source, d).collect()
        states[d] = {
            "counts": tuple(
                warehouse.read(s).count() for s in (T.RESULTS, T.RACE_RESULTS, T.CALCULATED_RACE_RESULTS)
            ),
            "drivers": _standings(warehouse.read(T.DRIVER_STANDINGS), "driver_name", 2021),
            "teams": _standings(warehouse.read(T.CONSTRUCTOR_STANDINGS), "team", 2021),
            "drivers2020": _standings(warehouse.read(T.DRIVER_STANDINGS), "driver_name", 2020),
            "teams2020": _standings(warehouse.read(T.CONSTRUCTOR_STANDINGS), "team", 2020),
        }
    return source, warehouse, states


@pytest.mark.parametrize("batch", BATCHES)
def test_state_after_each_batch(loaded, batch):
    _, _, states = loaded
    state = states[batch]
    assert state["counts"] == EXPECTED_ROWS[batch]
    assert state["drivers"] == EXPECTED_2021_DRIVERS[batch]
    assert state["teams"] == EXPECTED_2021_TEAMS[batch]
    assert state["drivers2020"] == EXPECTED_2020_DRIVERS
    assert state["teams2020"] == EXPECTED_2020_TEAMS


@pytest.mark.parametrize("spec", T.STORED_TABLES, ids=lambda s: s.name)
def test_incremental_equals_replay(loaded, spec):
    source, warehouse, _ = loaded
    cols = [c for c in spec.columns if c not in T.AUDIT_COLUMNS]
    assert _rows(warehouse.read(spec), cols) == _rows(Replay(source).table(spec.name), cols)


def test_replay_up_to_a_batch_equals_state_then(loaded, spark):
    source, _, states = loaded
    replay = Replay(source, upto="2021-04-04")
    assert replay.fact("results").count() == states["2021-04-04"]["counts"][0]
    assert _standings(replay.driver_standings, "driver_name", 2021) == states["2021-04-04"]["drivers"]


def test_stale_score_is_kept_and_dominance_measures(loaded):
    _, warehouse, _ = loaded
    calc = warehouse.read(T.CALCULATED_RACE_RESULTS)
    stale = calc.where((F.col("race_id") == 3) & (F.col("driver_id") == 2)).collect()
    assert len(stale) == 1 and stale[0]["position"] == 6 and stale[0]["updated_date"] is None
    updated = calc.where((F.col("race_id") == 2) & (F.col("driver_id") == 2)).collect()[0]
    assert updated["position"] == 3 and updated["calculated_points"] == 8 and updated["updated_date"] is not None
    out = {r["driver_name"]: (r["total_races"], r["total_points"], r["avg_points"])
           for r in analyses.dominant(calc, analyses.DRIVER, min_races=1).collect()}
    assert out["Cy Müller"] == (2, 18, 9.0)
    assert out["Bo Lind"][:2] == (3, 22)
    assert out["Ana Reyes"] == (3, 21, 7.0)


def test_orphan_race_is_missing_from_race_results_but_scored(loaded):
    _, warehouse, _ = loaded
    assert warehouse.read(T.RACE_RESULTS).where("race_id = 4").count() == 0
    assert warehouse.read(T.CALCULATED_RACE_RESULTS).where("race_id = 4").count() == 1


def test_null_race_time_gives_null_timestamp(loaded):
    _, warehouse, _ = loaded
    row = warehouse.read(T.RACES).where("race_id = 1").collect()[0]
    assert row["race_timestamp"] is None


def test_quarantine_keeps_conflicting_rows(loaded):
    _, warehouse, _ = loaded
    rows = warehouse.read(T.QUARANTINE).where("table_name = 'lap_times'").collect()
    assert len(rows) == 2 and {r["reason"] for r in rows} == {"conflicting_key"}


def test_missing_batch_writes_nothing(loaded):
    source, warehouse, _ = loaded
    before = {r["table_name"]: r["rows"] for r in warehouse.row_counts(T.STORED_TABLES).collect()}
    after = {r["table_name"]: r["rows"] for r in loading.load_batch(warehouse, source, "2021-05-01").collect()}
    assert before == after


def test_results_without_a_driver_name_are_quarantined_until_it_is_sent(spark, scratch):
    feeds = write_feed_tables(spark, f"{scratch}/feeds", BATCHES[:1])
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    loading.load_batch(warehouse, FeedTables(spark, feeds), BATCHES[0]).collect()
    # one name is taken out for the test, then sent again
    nameless = warehouse.read(T.DRIVERS).withColumn("name", F.when(F.col("driver_id") != 2, F.col("name"))).collect()
    drivers = warehouse.read(T.DRIVERS).collect()
    kept = "table_name = 'race_results'"
    for rows, count in ((nameless, 1), (drivers, 0)):
        warehouse.overwrite(spark.createDataFrame(rows, T.DRIVERS.schema), T.DRIVERS)
        loading.refresh_race_results(warehouse, BATCHES[0], races=[1, 4])
        found = warehouse.read(T.QUARANTINE).where(kept).collect()
        assert len(found) == count and all(r["reason"] == "null_driver_name" for r in found)
