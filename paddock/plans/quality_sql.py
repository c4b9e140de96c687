"""Expected-result SQL (DuckDB dialect) for the load and quality checks, used by the tests."""

from __future__ import annotations

from paddock.plans.replay_sql import state_query

RESULTS_DUPLICATE_KEYS_SQL = state_query(
    """
SELECT race_id, driver_id, count(*) AS row_count FROM results_now
GROUP BY race_id, driver_id HAVING count(*) > 1
ORDER BY race_id ASC, driver_id DESC"""
)

ROWS_PER_RACE_SQL = state_query(
    """
, a AS (SELECT race_id, count(*) AS n FROM results_now GROUP BY race_id),
  b AS (SELECT race_id, count(*) AS n FROM race_results_now GROUP BY race_id)
SELECT coalesce(a.race_id, b.race_id) AS race_id, coalesce(a.n, 0) AS result_rows, coalesce(b.n, 0) AS report_rows
FROM a FULL OUTER JOIN b ON a.race_id = b.race_id
ORDER BY race_id DESC"""
)

STANDINGS_ROWS_PER_SEASON_SQL = state_query(
    """
, a AS (SELECT race_year, count(*) AS n FROM driver_standings_now GROUP BY race_year),
  b AS (SELECT race_year, count(*) AS n FROM constructor_standings_now GROUP BY race_year)
SELECT coalesce(a.race_year, b.race_year) AS race_year, coalesce(a.n, 0) AS driver_rows, coalesce(b.n, 0) AS team_rows
FROM a FULL OUTER JOIN b ON a.race_year IS NOT DISTINCT FROM b.race_year
ORDER BY race_year DESC"""
)

SEASON_LEADERS_SQL = state_query(
    """
SELECT race_year, driver_name, driver_nationality, total_points, wins
FROM driver_standings_now WHERE rank = 1 ORDER BY race_year"""
)

TEAM_SEASON_LEADERS_SQL = state_query(
    """
SELECT race_year, team, total_points, wins FROM constructor_standings_now WHERE rank = 1 ORDER BY race_year"""
)

ORPHAN_RESULTS_SQL = state_query(
    """
, flags AS (
  SELECT r.result_id, r.race_id,
         ra.race_id IS NULL AS missing_race,
         NOT EXISTS (SELECT 1 FROM drivers_now d WHERE d.driver_id = r.driver_id) AS missing_driver,
         NOT EXISTS (SELECT 1 FROM constructors_now k WHERE k.constructor_id = r.constructor_id) AS missing_constructor,
         ra.race_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM circuits_now c WHERE c.circuit_id = ra.circuit_id) AS missing_circuit
  FROM results_now r LEFT JOIN races_now ra ON ra.race_id = r.race_id)
SELECT * FROM flags WHERE missing_race OR missing_driver OR missing_constructor OR missing_circuit"""
)

STALE_CALCULATED_RESULTS_SQL = state_query(
    """
, cur AS (SELECT race_id, driver_id, position FROM results_now
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC, result_id ASC) = 1)
SELECT c.driver_id, c.race_id, c.position AS stored_position, cur.position AS current_position, c.calculated_points
FROM calculated_now c LEFT JOIN cur ON cur.race_id = c.race_id AND cur.driver_id = c.driver_id
WHERE cur.race_id IS NULL OR cur.position IS NULL OR cur.position > 10"""
)

NAME_COLLISIONS_SQL = """
WITH newest AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)),
names AS (
  SELECT 'driver' AS kind, name.forename || ' ' || name.surname AS name, driverId AS id
    FROM drivers WHERE file_date = (SELECT d FROM newest)
  UNION ALL
  SELECT 'team', name, constructorId FROM constructors WHERE file_date = (SELECT d FROM newest))
SELECT kind, name, count(DISTINCT id) AS id_count FROM names
WHERE name IS NOT NULL AND id IS NOT NULL
GROUP BY kind, name HAVING count(DISTINCT id) >= 2
"""

BATCH_CHANGE_COUNTS_SQL = state_query(
    """
, kept AS (
  SELECT 'results' AS table_name, file_date, CAST(row(result_id, race_id) AS VARCHAR) AS k FROM b_results
  UNION ALL SELECT 'pit_stops', file_date, CAST(row(race_id, driver_id, stop) AS VARCHAR) FROM b_pit_stops
  UNION ALL SELECT 'lap_times', file_date, CAST(row(race_id, driver_id, lap) AS VARCHAR) FROM b_lap_times
  UNION ALL SELECT 'qualifying', file_date, CAST(row(qualify_id, race_id) AS VARCHAR) FROM b_qualifying),
  marked AS (SELECT *, file_date = min(file_date) OVER (PARTITION BY table_name, k) AS is_new FROM kept)
SELECT table_name, file_date,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS updated
FROM marked GROUP BY table_name, file_date"""
)

QUARANTINE_COUNTS_SQL = state_query("SELECT table_name, file_date, reason, CAST(rows AS BIGINT) AS rows FROM quarantine_now")

CALCULATED_MERGE_COUNTS_SQL = state_query(
    """
, batches AS (
  SELECT DISTINCT file_date FROM (
    SELECT file_date FROM results UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM drivers UNION ALL SELECT file_date FROM constructors)
  WHERE file_date IS NOT NULL)
SELECT b.file_date,
       CAST((SELECT count(*) FROM scored s WHERE s.file_date = b.file_date) AS BIGINT) AS source_rows,
       CAST((SELECT count(DISTINCT (s.driver_id, s.race_id)) FROM scored s WHERE s.file_date <= b.file_date) AS BIGINT)
         AS target_rows
FROM batches b"""
)

LAP_TIME_SUMMARY_SQL = state_query(
    """
SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS best_lap_ms,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, avg(milliseconds) AS avg_lap_ms
FROM lap_times_now GROUP BY race_id, driver_id"""
)

PIT_STOP_SUMMARY_SQL = state_query(
    """
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_stop_ms,
       max(milliseconds) AS longest_stop_ms
FROM pit_stops_now GROUP BY race_id, driver_id"""
)

AFFECTED_SEASONS_SQL = state_query(
    """
, newest AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying))
SELECT * FROM race_results_now
WHERE race_year IN (SELECT race_year FROM race_results_now WHERE file_date = (SELECT d FROM newest))"""
)

REBUILD_RACE_RESULTS_SQL = state_query(
    """
SELECT r.race_id, ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
       c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
       d.nationality AS driver_nationality, k.name AS team, r.grid, r.fastest_lap, r.time AS race_time,
       r.points, r.position, r.file_date
FROM results_now r
JOIN races_now ra ON ra.race_id = r.race_id
JOIN circuits_now c ON c.circuit_id = ra.circuit_id
JOIN drivers_now d ON d.driver_id = r.driver_id
JOIN constructors_now k ON k.constructor_id = r.constructor_id
WHERE d.name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.race_id, d.name ORDER BY r.file_date DESC, r.result_id ASC) = 1"""
)

RESCORE_ALL_RESULTS_SQL = state_query(
    """
SELECT ra.race_year, k.name AS team_name, r.driver_id, d.name AS driver_name, r.race_id, r.position,
       CAST(trunc(r.points) AS INTEGER) AS points, 11 - r.position AS calculated_points
FROM results_now r
JOIN drivers_now d ON d.driver_id = r.driver_id
JOIN constructors_now k ON k.constructor_id = r.constructor_id
JOIN races_now ra ON ra.race_id = r.race_id
WHERE r.position <= 10
QUALIFY row_number() OVER (PARTITION BY r.driver_id, r.race_id ORDER BY r.file_date DESC, r.result_id ASC) = 1"""
)
