"""Warehouse writes: upsert semantics, untouched partitions, column merge, roll forward."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from paddock.operators.storage import DuplicateKeyError, Warehouse
from paddock.plans.tables import TableSpec, schema_of

FACT = TableSpec("facts", "processed", schema_of("race_id BIGINT, k BIGINT, v STRING"), "race_id", ("race_id", "k"))
SCORES = TableSpec(
    "scores",
    "presentation",
    schema_of("k BIGINT, name STRING, score INT, created_date TIMESTAMP, updated_date TIMESTAMP"),
    None,
    ("k",),
)


def _files(path):
    out = {}
    for d, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                out[os.path.join(d, f)] = os.path.getmtime(os.path.join(d, f))
    return out


def test_upsert_replaces_inserts_keeps_and_leaves_other_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.upsert(spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], FACT.schema), FACT)
    before = {p: m for p, m in _files(wh.table_path(FACT)).items() if "race_id=2" in p}
    wh.upsert(spark.createDataFrame([(1, 2, "B"), (1, 3, "new")], FACT.schema), FACT)
    rows = sorted(tuple(r) for r in wh.read(FACT).collect())
    assert rows == [(1, 1, "a"), (1, 2, "B"), (1, 3, "new"), (2, 1, "c")]
    after = {p: m for p, m in _files(wh.table_path(FACT)).items() if "race_id=2" in p}
    assert before == after
    assert spark.table(wh.qualified(FACT)).count() == 4


def test_upsert_rejects_duplicate_keys_before_writing(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(DuplicateKeyError):
        wh.upsert(spark.createDataFrame([(1, 1, "a"), (1, 1, "b")], FACT.schema), FACT)
    assert not wh.exists(FACT)


def test_upsert_columns_updates_only_listed_columns(spark, scratch):
    wh = Warehouse(spark, scratch)
    offered = "k bigint, name string, score int"
    wh.upsert_columns(spark.createDataFrame([(1, "first", 5), (2, "two", 3)], offered), SCORES, ["score"])
    wh.upsert_columns(spark.createDataFrame([(1, "renamed", None), (3, "three", 1)], offered), SCORES, ["score"])
    rows = {r["k"]: r for r in wh.read(SCORES).collect()}
    assert rows[1]["name"] == "first" and rows[1]["score"] is None and rows[1]["updated_date"] is not None
    assert rows[2]["updated_date"] is None and rows[3]["created_date"] is not None and rows[3]["updated_date"] is None


class Stop(Exception):
    """Ends a write at a chosen step."""


def _stop(step):
    if step.startswith("staged:"):
        raise Stop


@pytest.mark.parametrize("write", ["overwrite", "replace_partitions", "upsert"])
def test_a_stopped_write_leaves_all_old_rows_and_can_run_again(spark, scratch, write):
    wh = Warehouse(spark, scratch)
    old = [(1, 1, "a"), (2, 1, "c")]
    wh.upsert(spark.createDataFrame(old, FACT.schema), FACT)
    new = spark.createDataFrame([(1, 2, "b")], FACT.schema)
    with pytest.raises(Stop):
        getattr(wh, write)(new, FACT, on_step=_stop)
    assert sorted(tuple(r) for r in Warehouse(spark, scratch).read(FACT).collect()) == old
    getattr(wh, write)(new, FACT)
    expected = {"overwrite": [(1, 2, "b")], "replace_partitions": [(1, 2, "b"), (2, 1, "c")], "upsert": [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]}
    assert sorted(tuple(r) for r in wh.read(FACT).collect()) == expected[write]


def test_replace_partitions_keeps_other_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace_partitions(spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], FACT.schema), FACT)
    wh.replace_partitions(spark.createDataFrame([(2, 5, "z")], FACT.schema), FACT)
    assert sorted(tuple(r) for r in wh.read(FACT).collect()) == [(1, 1, "a"), (2, 5, "z")]


def test_upsert_reads_only_touched_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.upsert(spark.createDataFrame([(1, 1, "a"), (2, 1, "c")], FACT.schema), FACT)
    for path in _files(wh.table_path(FACT)):
        if "race_id=2" in path:  # made unreadable for the test, so that reading it would fail
            with open(path, "wb") as file:
                file.write(b"not a table")
            os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    wh.upsert(spark.createDataFrame([(1, 2, "b")], FACT.schema), FACT)
    assert sorted(tuple(r) for r in wh.read(FACT).where("race_id = 1").collect()) == [(1, 1, "a"), (1, 2, "b")]
    with pytest.raises(Exception, match="(?i)parquet"):
        wh.read(FACT).collect()


def test_null_and_odd_partition_values(spark, scratch):
    spec = TableSpec("notes", "processed", schema_of("kind STRING, k BIGINT, v STRING"), "kind", ("kind", "k"))
    wh = Warehouse(spark, scratch)
    rows = [(None, 1, "a"), ("x/y: 'z' %", 1, "b"), ("plain", 1, "c")]
    wh.upsert(spark.createDataFrame(rows, spec.schema), spec)
    wh.upsert(spark.createDataFrame([(None, 1, "A"), ("x/y: 'z' %", 2, "d")], spec.schema), spec)
    found = {tuple(r) for r in wh.read(spec).collect()}
    assert found == {(None, 1, "A"), ("x/y: 'z' %", 1, "b"), ("x/y: 'z' %", 2, "d"), ("plain", 1, "c")}
    assert {tuple(r) for r in spark.table(wh.qualified(spec)).collect()} == found
    wh.remove_partition(spec, "plain")
    assert wh.read(spec).where("kind = 'plain'").isEmpty() and wh.read(spec).count() == 3


def test_many_column_merges_are_folded_in(spark, scratch, monkeypatch):
    monkeypatch.setattr("paddock.operators.storage.MOST_CHANGES", 2)
    wh = Warehouse(spark, scratch)
    for i in range(6):
        wh.upsert_columns(spark.createDataFrame([(1, f"n{i}", i), (10 + i, "new", i)], "k bigint, name string, score int"), SCORES, ["score"])
        rows = {r["k"]: (r["name"], r["score"]) for r in wh.read(SCORES).collect()}
        assert rows == {1: ("n0", i)} | {10 + j: ("new", j) for j in range(i + 1)}
        assert {r["k"]: (r["name"], r["score"]) for r in spark.table(wh.qualified(SCORES)).collect()} == rows
        assert len(wh.log(SCORES).current().writes) <= 3


def test_views_show_later_writes(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.upsert(spark.createDataFrame([(1, 1, "a")], FACT.schema), FACT)
    wh.create_views([FACT])
    spark.sql("CREATE OR REPLACE TEMPORARY VIEW made_of_it AS SELECT k, v FROM facts WHERE k > 0")
    assert [tuple(r) for r in spark.table("made_of_it").collect()] == [(1, "a")]
    wh.upsert(spark.createDataFrame([(1, 1, "changed"), (2, 7, "b")], FACT.schema), FACT)
    assert sorted(tuple(r) for r in spark.table("made_of_it").collect()) == [(1, "changed"), (7, "b")]


def test_roll_back_and_drop(spark, scratch):
    wh = Warehouse(spark, scratch)
    for batch, v in (("2021-01-03", "a"), ("2021-01-10", "b"), ("2021-01-17", "c")):
        with wh.loading(batch):
            wh.upsert(spark.createDataFrame([(1, 1, v)], FACT.schema), FACT)
    states = []
    for batch in ("2021-02-01", "2021-01-10", "2021-01-01"):
        wh.roll_back(FACT, batch)
        states.append([tuple(r) for r in wh.read(FACT).collect()])
    assert states == [[(1, 1, "c")], [(1, 1, "a")], []]
    wh.drop("processed", "facts")
    assert not wh.exists(FACT) and wh.tables("processed") == [] and not _files(wh.table_path(FACT))
    wh.upsert(spark.createDataFrame([(3, 1, "again")], FACT.schema), FACT)
    assert wh.tables("processed") == ["facts"] and wh.read(FACT).count() == 1


BLOCKS = replace(FACT, name="blocks", blocks=4)


def test_many_races_share_a_fixed_number_of_folders(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.upsert(spark.range(300).selectExpr("id AS race_id", "1L AS k", "'old' AS v"), BLOCKS)
    assert len({os.path.dirname(path) for path in _files(wh.table_path(BLOCKS))}) == 4
    assert [row["is_partition"] for row in wh.describe(BLOCKS).collect()] == [True, False, False]
    assert wh.read(BLOCKS, [5, 9, 1000]).count() == 2


def test_upserts_of_blocks_write_touched_races_only(spark, scratch, monkeypatch):
    monkeypatch.setattr("paddock.operators.storage.MOST_CHANGES", 3)
    wh = Warehouse(spark, scratch)
    expected = {(race, k): "old" for race in (None, 1, 2, 5) for k in (1, 2)}
    wh.upsert(spark.createDataFrame([(*key, v) for key, v in expected.items()], BLOCKS.schema), BLOCKS)
    for i in range(5):
        new = {(1, 2): f"v{i}", (5, 10 + i): "new", (None, 1): f"n{i}"}
        expected |= new
        before = _files(wh.table_path(BLOCKS))
        wh.upsert(spark.createDataFrame([(*key, v) for key, v in new.items()], BLOCKS.schema), BLOCKS)
        after = _files(wh.table_path(BLOCKS))
        assert before.items() <= after.items()
        for rows in (wh.read(BLOCKS), spark.table(wh.qualified(BLOCKS))):
            assert sorted(map(str, rows.collect())) == sorted(map(str, spark.createDataFrame([(*key, v) for key, v in expected.items()], BLOCKS.schema).collect()))
        newest = wh.log(BLOCKS).current().writes[-1].name
        assert {r[0] for r in spark.read.parquet(f"{wh.table_path(BLOCKS)}/_write={newest}").select("race_id").collect()} == {None, 1, 5}
    wh.replace_partitions(spark.createDataFrame([(1, 7, "z")], BLOCKS.schema), BLOCKS)
    assert [tuple(r) for r in wh.read(BLOCKS, [1]).collect()] == [(1, 7, "z")]
    assert wh.read(BLOCKS).count() == len(expected) - 2 + 1
