"""Raw batch folders in all six layouts, read back with the fixed schemas."""

from __future__ import annotations

import os
from paddock.sources.raw_layer import raw_layer_summary, register_raw_layer


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _batch(root, d):
    # Made-up feed files for one batch.
    _write(f"{root}/{d}/circuits.csv",
           "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
           "1,one,One,Town ,Land,1.5,2.5,\\N,u\n"
           "2,two,\"Two, Park\",Town,Land,3,4,7,u,extra\n")
    _write(f"{root}/{d}/races.csv",
           "a,b,c,d,e,f,g,h\n1,2020,1,1,Race,2020-05-01,\\N,u\n")
    _write(f"{root}/{d}/constructors.json",
           '{"constructorId": 1, "constructorRef": "a", "name": "Arrow", "nationality": "X", "url": "u"}\n'
           "{not json\n"
           '{"constructorId": "2", "name": "Bolt"}\n')
    _write(f"{root}/{d}/drivers.json",
           '{"driverId": 1, "driverRef": "r", "number": 7, "code": "\\\\N", "name": {"forename": "Ana", '
           '"surname": "Reyes"}, "dob": "1990-01-01", "nationality": "X", "url": "u"}\n')
    _write(f"{root}/{d}/results.json",
           '{"resultId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "points": 4.5, "statusId": "1"}\n')
    _write(f"{root}/{d}/pit_stops.json",
           '[\n {"raceId": 1, "driverId": 1, "stop": 1, "lap": 5, "time": "14:00:00",\n'
           '  "duration": "1:02.345", "milliseconds": 62345},\n'
           ' {"raceId": 1, "driverId": 1, "stop": 2, "lap": 9, "time": "14:20:00", "duration": "22.1",'
           ' "milliseconds": 22100}\n]\n')
    _write(f"{root}/{d}/lap_times/part-1.csv", "1,1,1,1,1:20.000,80000\n1,1,2,1,1:21.000,81000\n")
    _write(f"{root}/{d}/lap_times/part-2.csv", "1,1,2,1,1:21.000,81000\n1,2,1\n")
    _write(f"{root}/{d}/qualifying/a.json", '[{"qualifyId": 1, "raceId": 1, "driverId": 1, "q1": ""}]')
    _write(f"{root}/{d}/qualifying/b.json", '[{"qualifyId": 2, "raceId": 1, "driverId": 2, "q2": "\\\\N"}]')


def test_raw_layer_tables_over_a_batch(spark, scratch):
    _batch(scratch, "2021-03-21")
    register_raw_layer(spark, f"{scratch}/2021-03-21", "raw_test")
    summary = {r["table_name"]: (r["column_count"], r["row_count"]) for r in raw_layer_summary(spark, "raw_test").collect()}
    assert summary == {
        "circuits": (9, 2), "races": (8, 1), "constructors": (5, 3), "drivers": (8, 1),
        "results": (18, 1), "pit_stops": (7, 2), "lap_times": (6, 4), "qualifying": (9, 2),
    }
    points = spark.table("raw_test.results").collect()[0]["points"]
    assert points is None
    assert str(spark.table("raw_test.races").schema["date"].dataType) == "DateType()"
