"""Expected-result SQL (DuckDB dialect) for the warehouse state after all batches.

These statements restate, in plain SQL over the raw feed tables registered
as views under their feed names, what the replayed tables must contain.
They are used only to test the Spark jobs; nothing in the jobs runs them.

``STATE_CTES`` is a WITH clause defining, per feed, the rows each batch keeps
(``k_<feed>``), the processed rows of every batch (``b_<feed>``), the current
tables (``<feed>_now``), and the reporting tables ``race_results_now``,
``driver_standings_now``, ``constructor_standings_now``, ``scored`` and
``calculated_now``.
"""

from __future__ import annotations

_KEYS = {
    "circuits": ["circuitId"],
    "races": ["raceId"],
    "constructors": ["constructorId"],
    "drivers": ["driverId"],
    "pit_stops": ["raceId", "driverId", "stop"],
    "lap_times": ["raceId", "driverId", "lap"],
    "qualifying": ["qualifyId", "raceId"],
}

_PROCESSED = {
    "circuits": "circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, "
    "lat AS latitude, lng AS longitude, alt AS altitude",
    "races": "raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, "
    "CASE WHEN regexp_full_match(date || ' ' || time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp",
    "constructors": "constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality",
    "drivers": "driverId AS driver_id, driverRef AS driver_ref, number, code, "
    "name.forename || ' ' || name.surname AS name, dob, nationality",
    "results": "resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, "
    "number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, "
    "time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, "
    "fastestLapSpeed AS fastest_lap_speed",
    "pit_stops": "raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds",
    "lap_times": "raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds",
    "qualifying": "qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, "
    "constructorId AS constructor_id, number, position, q1, q2, q3",
}

_FACT_KEYS = {
    "results": "result_id, race_id",
    "pit_stops": "race_id, driver_id, stop",
    "lap_times": "race_id, driver_id, lap",
    "qualifying": "qualify_id, race_id",
}


def _not_null(cols: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


def _keyed_ctes(feed: str) -> str:
    keys = _KEYS[feed]
    key_list = ", ".join(keys)
    return f"""
  d_{feed} AS (SELECT DISTINCT * FROM {feed} WHERE {_not_null(keys)}),
  c_{feed} AS (SELECT file_date, {key_list} FROM d_{feed} GROUP BY ALL HAVING count(*) > 1),
  k_{feed} AS (SELECT * FROM d_{feed} ANTI JOIN c_{feed} USING (file_date, {key_list})),
  q_{feed} AS (
    SELECT '{feed}' AS table_name, file_date, 'null_key' AS reason, count(*) AS rows
      FROM {feed} WHERE NOT ({_not_null(keys)}) GROUP BY ALL
    UNION ALL
    SELECT '{feed}', file_date, 'conflicting_key', count(*)
      FROM {feed} SEMI JOIN c_{feed} USING (file_date, {key_list}) GROUP BY ALL),"""


_RESULTS_CTES = """
  r_valid AS (SELECT * FROM results WHERE resultId IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL),
  r_low AS (SELECT * FROM r_valid QUALIFY resultId = min(resultId) OVER (PARTITION BY file_date, raceId, driverId)),
  d_results AS (SELECT DISTINCT * FROM r_low),
  c_results AS (SELECT file_date, resultId, raceId FROM d_results GROUP BY ALL HAVING count(*) > 1),
  k_results AS (SELECT * FROM d_results ANTI JOIN c_results USING (file_date, resultId, raceId)),
  q_results AS (
    SELECT 'results' AS table_name, file_date, 'null_key' AS reason, count(*) AS rows
      FROM results WHERE resultId IS NULL OR raceId IS NULL OR driverId IS NULL GROUP BY ALL
    UNION ALL
    SELECT 'results', file_date, 'conflicting_key', count(*)
      FROM r_low SEMI JOIN c_results USING (file_date, resultId, raceId) GROUP BY ALL),"""


def _processed_ctes(feed: str) -> str:
    out = f"""
  b_{feed} AS (SELECT {_PROCESSED[feed]}, file_date FROM k_{feed}),"""
    if feed in _FACT_KEYS:
        out += f"""
  {feed}_now AS (SELECT * FROM b_{feed}
    QUALIFY row_number() OVER (PARTITION BY {_FACT_KEYS[feed]} ORDER BY file_date DESC) = 1),"""
    else:
        out += f"""
  {feed}_now AS (SELECT * FROM b_{feed} WHERE file_date = (SELECT max(file_date) FROM {feed})),"""
    return out


_REPORT_CTES = """
  bmap AS (
    SELECT b.file_date AS batch,
      (SELECT max(x.file_date) FROM races x WHERE x.file_date <= b.file_date) AS races_d,
      (SELECT max(x.file_date) FROM circuits x WHERE x.file_date <= b.file_date) AS circuits_d,
      (SELECT max(x.file_date) FROM drivers x WHERE x.file_date <= b.file_date) AS drivers_d,
      (SELECT max(x.file_date) FROM constructors x WHERE x.file_date <= b.file_date) AS constructors_d
    FROM (SELECT DISTINCT file_date FROM results) b),
  rr_rows AS (
    SELECT r.result_id, r.race_id, ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
           c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
           d.nationality AS driver_nationality, k.name AS team, r.grid, r.fastest_lap, r.time AS race_time,
           r.points, r.position, r.file_date
    FROM b_results r
    JOIN bmap m ON m.batch = r.file_date
    JOIN b_races ra ON ra.race_id = r.race_id AND ra.file_date = m.races_d
    JOIN b_circuits c ON c.circuit_id = ra.circuit_id AND c.file_date = m.circuits_d
    JOIN b_drivers d ON d.driver_id = r.driver_id AND d.file_date = m.drivers_d
    JOIN b_constructors k ON k.constructor_id = r.constructor_id AND k.file_date = m.constructors_d),
  race_results_now AS (
    SELECT * EXCLUDE (result_id) FROM rr_rows WHERE driver_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_name ORDER BY file_date DESC, result_id ASC) = 1),
  driver_standings_now AS (
    SELECT race_year, driver_name, driver_nationality,
           CAST(sum(points) AS DOUBLE) AS total_points,
           count(*) FILTER (WHERE position = 1) AS wins,
           CAST(rank() OVER (PARTITION BY race_year
                ORDER BY sum(points) DESC NULLS LAST, count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
    FROM race_results_now GROUP BY race_year, driver_name, driver_nationality),
  constructor_standings_now AS (
    SELECT race_year, team,
           CAST(sum(points) AS DOUBLE) AS total_points,
           count(*) FILTER (WHERE position = 1) AS wins,
           CAST(rank() OVER (PARTITION BY race_year
                ORDER BY sum(points) DESC NULLS LAST, count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
    FROM race_results_now GROUP BY race_year, team),
  scored AS (
    SELECT ra.race_year, k.name AS team_name, r.driver_id, d.name AS driver_name, r.race_id, r.position,
           CAST(trunc(r.points) AS INTEGER) AS points, 11 - r.position AS calculated_points, r.file_date
    FROM b_results r
    JOIN bmap m ON m.batch = r.file_date
    JOIN b_drivers d ON d.driver_id = r.driver_id AND d.file_date = m.drivers_d
    JOIN b_constructors k ON k.constructor_id = r.constructor_id AND k.file_date = m.constructors_d
    JOIN b_races ra ON ra.race_id = r.race_id AND ra.file_date = m.races_d
    WHERE r.position <= 10),
  scored_first AS (SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1),
  scored_last AS (SELECT *, count(*) OVER (PARTITION BY driver_id, race_id) AS offers FROM scored
    QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1),
  calculated_now AS (
    SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id,
           l.position, l.points, l.calculated_points, l.offers
    FROM scored_first f JOIN scored_last l USING (driver_id, race_id)),
  quarantine_now AS (
    SELECT * FROM q_circuits UNION ALL SELECT * FROM q_races UNION ALL SELECT * FROM q_constructors
    UNION ALL SELECT * FROM q_drivers UNION ALL SELECT * FROM q_results UNION ALL SELECT * FROM q_pit_stops
    UNION ALL SELECT * FROM q_lap_times UNION ALL SELECT * FROM q_qualifying)"""


def _state_ctes() -> str:
    parts = ["WITH"]
    for feed in ("circuits", "races", "constructors", "drivers"):
        parts.append(_keyed_ctes(feed))
    parts.append(_RESULTS_CTES)
    for feed in ("pit_stops", "lap_times", "qualifying"):
        parts.append(_keyed_ctes(feed))
    for feed in _PROCESSED:
        parts.append(_processed_ctes(feed))
    parts.append(_REPORT_CTES)
    return "".join(parts) + "\n"


STATE_CTES = _state_ctes()


def state_query(select: str) -> str:
    """A full statement: the state CTEs followed by ``select``."""
    return STATE_CTES + select.strip() + "\n"


# The processed and presentation tables after all batches, audit columns left out.
CIRCUITS_NOW_SQL = state_query("SELECT * FROM circuits_now")
RACES_NOW_SQL = state_query("SELECT * FROM races_now")
CONSTRUCTORS_NOW_SQL = state_query("SELECT * FROM constructors_now")
DRIVERS_NOW_SQL = state_query("SELECT * FROM drivers_now")
RESULTS_NOW_SQL = state_query("SELECT * FROM results_now")
PIT_STOPS_NOW_SQL = state_query("SELECT * FROM pit_stops_now")
LAP_TIMES_NOW_SQL = state_query("SELECT * FROM lap_times_now")
QUALIFYING_NOW_SQL = state_query("SELECT * FROM qualifying_now")
RACE_RESULTS_NOW_SQL = state_query("SELECT * FROM race_results_now")
DRIVER_STANDINGS_SQL = state_query("SELECT * FROM driver_standings_now")
CONSTRUCTOR_STANDINGS_SQL = state_query("SELECT * FROM constructor_standings_now")
CALCULATED_NOW_SQL = state_query("SELECT * EXCLUDE (offers) FROM calculated_now")
