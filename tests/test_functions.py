"""Column expressions: names, race start times, scores."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from paddock.functions.columns import full_name, points_as_int, position_score, race_timestamp


def test_full_name_keeps_text_and_propagates_null(spark):
    df = spark.createDataFrame(
        [(("Ana", "Reyes"),), (("Bo ", "Lind "),), ((None, "X"),), (None,)],
        "name struct<forename:string, surname:string>",
    )
    assert [r[0] for r in df.select(full_name("name")).collect()] == ["Ana Reyes", "Bo  Lind ", None, None]


def test_race_timestamp_is_strict_and_utc(spark):
    cases = [
        ("2021-05-02", "14:00:00", datetime.datetime(2021, 5, 2, 14, 0)),
        ("2021-05-02", "\\N", None),
        ("2021-05-02", "TBC", None),
        ("2021-05-02", "14:00", None),
        ("2021-05-02", "25:00:00", None),
        ("2021-05-02", " 14:00:00", None),
        (None, "14:00:00", None),
        ("2021-05-02", None, None),
    ]
    df = spark.createDataFrame([c[:2] for c in cases], "date string, time string")
    got = [r[0] for r in df.select(F.date_format(race_timestamp("date", "time"), "yyyy-MM-dd HH:mm:ss")).collect()]
    want = [None if c[2] is None else c[2].strftime("%Y-%m-%d %H:%M:%S") for c in cases]
    assert got == want


def test_scores(spark):
    df = spark.createDataFrame([(1, 4.5), (10, 25.0), (None, None)], "position int, points float")
    rows = df.select(position_score("position"), points_as_int("points")).collect()
    assert [tuple(r) for r in rows] == [(10, 4), (1, 25), (None, None)]
