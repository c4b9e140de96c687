"""A four-batch fixture of made-up races, built for the tests.

It exercises a win, half points, a tied rank, a NULL position, a duplicate
(race, driver) under a higher result id, a race at an unknown circuit, a
season spanning batches, a correction and a correction to NULL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from paddock.sources.feeds import FEEDS

BATCHES = ["2021-03-21", "2021-03-28", "2021-04-04", "2021-04-11"]

CIRCUITS = [(1, "one", "Circuit One", "Town A", "Land A", 1.0, 2.0, 10, "u1"),
            (2, "two", "Circuit Two", "Town B", "Land B", 3.0, 4.0, None, "u2")]
CONSTRUCTORS = [(1, "arrow", "Arrow", "Aland", "u"), (2, "bolt", "Bolt", "Bland", "u")]
DRIVERS = [
    (1, "reyes", 7, "REY", ("Ana", "Reyes"), date(1990, 1, 1), "Aland", "u"),
    (2, "lind", None, "LIN", ("Bo", "Lind"), date(1991, 1, 1), "Bland", "u"),
    (3, "muller", 9, "MUL", ("Cy", "Müller"), date(1992, 1, 1), "Cland", "u"),
    (4, "okafor", 11, "OKA", ("Di", "Okafor"), date(1993, 1, 1), "Dland", "u"),
]
RACES = [
    (1, 2020, 1, 1, "Race One", "2020-05-01", "\\N", "u"),
    (2, 2021, 1, 1, "Race Two", "2021-03-27", "14:00:00", "u"),
    (3, 2021, 2, 2, "Race Three", "2021-04-03", "14:00:00", "u"),
    (4, 2020, 2, 99, "Race Four", "2020-05-08", "14:00:00", "u"),
]
# batch, resultId, raceId, driverId, constructorId, position, points
RESULTS = [
    (0, 1, 1, 1, 1, 1, 10.0), (0, 2, 1, 2, 2, 2, 4.5), (0, 3, 1, 3, 2, 3, 4.5),
    (0, 4, 1, 4, 1, None, 0.0), (0, 5, 1, 4, 2, 11, 0.0), (0, 6, 4, 1, 1, 10, 1.0),
    (1, 7, 2, 1, 1, 1, 25.0), (1, 8, 2, 2, 2, 2, 18.0), (1, 9, 2, 3, 2, 11, 0.0),
    (2, 10, 3, 2, 2, 6, 7.0), (2, 11, 3, 3, 2, 1, 13.5),
    (3, 8, 2, 2, 2, 3, 15.0), (3, 10, 3, 2, 2, None, 0.0),
]


def _result_row(batch, rid, race, driver, team, position, points):
    return (rid, race, driver, team, 1, 1, position, str(position), position, points, 50,
            "1:00:00.000", 3600000, 10, 1, "1:20.000", 200.0, "1", BATCHES[batch])


def feed_rows(batches=BATCHES) -> dict[str, list[tuple]]:
    rows = {name: [] for name in FEEDS}
    for d in batches:
        rows["circuits"] += [r + (d,) for r in CIRCUITS]
        rows["constructors"] += [r + (d,) for r in CONSTRUCTORS]
        rows["drivers"] += [r + (d,) for r in DRIVERS]
        rows["races"] += [r + (d,) for r in RACES]
    for r in RESULTS:
        if BATCHES[r[0]] in batches:
            rows["results"].append(_result_row(*r))
            rid, race, driver = r[1], r[2], r[3]
            rows["lap_times"].append((race, driver, 1, r[5], "1:20.000", 80000 + rid, BATCHES[r[0]]))
            rows["pit_stops"].append((race, driver, 1, 5, "14:10:00", "22.5", 22500 + rid, BATCHES[r[0]]))
            rows["qualifying"].append((rid, race, driver, r[4], 1, r[5], "1:10.000", "\\N", "\\N", BATCHES[r[0]]))
    return rows


def write_feed_tables(spark: SparkSession, folder: str, batches=BATCHES) -> str:
    for name, rows in feed_rows(batches).items():
        spark.createDataFrame(rows, FEEDS[name].with_batch_schema()).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
