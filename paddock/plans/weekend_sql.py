"""Expected-result SQL (DuckDB dialect) for the reports over several feeds; used by the tests only."""

from __future__ import annotations

from paddock.plans.replay_sql import state_query

_LATEST = """(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC, {id}) = 1)"""
_RESULTS = _LATEST.format(table="results_now", id="result_id")
_QUALIFYING = _LATEST.format(table="qualifying_now", id="qualify_id")

RACE_WEEKEND_REPORT_SQL = state_query(f"""
SELECT r.race_id, r.driver_id, race_year, races.name AS race_name, d.name AS driver_name, c.name AS team, r.grid, r.position, r.points,
       q.position AS qualifying_position, driven.laps, laps_led, best_lap_ms, pit_stops, pit_stop_ms
FROM {_RESULTS} r
JOIN races_now races USING (race_id) JOIN drivers_now d USING (driver_id) JOIN constructors_now c USING (constructor_id)
LEFT JOIN {_QUALIFYING} q USING (race_id, driver_id)
LEFT JOIN (SELECT race_id, driver_id, count(*) AS laps, count(*) FILTER (position = 1) AS laps_led, min(milliseconds) AS best_lap_ms
           FROM lap_times_now GROUP BY ALL) driven USING (race_id, driver_id)
LEFT JOIN (SELECT race_id, driver_id, count(*) AS pit_stops, CAST(sum(milliseconds) AS BIGINT) AS pit_stop_ms
           FROM pit_stops_now GROUP BY ALL) USING (race_id, driver_id)
""")

DRIVER_STANDINGS_BY_ROUND_SQL = state_query("""
SELECT race_year, round, driver_name, driver_nationality, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year, round ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank
FROM (
  SELECT g.race_year, g.round, g.driver_name, g.driver_nationality, CAST(sum(r.points) AS DOUBLE) AS total_points,
         count(*) FILTER (r.position = 1) AS wins
  FROM (SELECT DISTINCT d.race_year, s.round, d.driver_name, d.driver_nationality
        FROM (SELECT x.*, n.round FROM race_results_now x JOIN races_now n USING (race_id) WHERE n.round IS NOT NULL) d
        JOIN (SELECT DISTINCT x.race_year, n.round FROM race_results_now x JOIN races_now n USING (race_id)) s
          ON s.race_year IS NOT DISTINCT FROM d.race_year AND s.round >= d.round) g
  JOIN (SELECT x.*, n.round FROM race_results_now x JOIN races_now n USING (race_id)) r
    ON r.race_year IS NOT DISTINCT FROM g.race_year AND r.driver_name IS NOT DISTINCT FROM g.driver_name
   AND r.driver_nationality IS NOT DISTINCT FROM g.driver_nationality AND r.round <= g.round
  GROUP BY ALL
)
""")

TEAMMATE_COMPARISON_SQL = state_query(f"""
, entries AS (
  SELECT r.race_id, race_year, r.constructor_id, r.driver_id, c.name AS team, d.name AS driver_name, r.position
  FROM {_RESULTS} r JOIN races_now USING (race_id) JOIN drivers_now d USING (driver_id) JOIN constructors_now c USING (constructor_id)
)
SELECT race_year, constructor_id, driver_id, team, driver_name, count(*) AS races, count(*) FILTER (beat_all) AS best_of_team,
       count(*) FILTER (beat_all) / count(*) AS best_share
FROM (
  SELECT a.*, bool_and(a.position IS NOT NULL AND (b.position IS NULL OR a.position < b.position)) AS beat_all
  FROM entries a JOIN entries b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id != b.driver_id
  GROUP BY ALL
)
GROUP BY ALL
""")

LAP_CHART_SQL = state_query("""
, stops AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops_now WHERE lap IS NOT NULL),
laps AS (
  SELECT l.race_id, l.driver_id, l.lap, l.position, l.milliseconds AS lap_ms,
         (SELECT CASE WHEN count(e.milliseconds) = l.lap THEN CAST(sum(e.milliseconds) AS BIGINT) END FROM lap_times_now e
          WHERE e.race_id = l.race_id AND e.driver_id = l.driver_id AND e.lap BETWEEN 1 AND l.lap) AS elapsed_ms,
         (SELECT count(*) FROM stops s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap = l.lap) > 0 AS stopped,
         (SELECT count(*) FROM stops s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap) + 1 AS stint_number
  FROM lap_times_now l WHERE l.lap >= 1
)
SELECT race_id, driver_id, lap, position, lap_ms, elapsed_ms, elapsed_ms - least_ms AS gap_ms,
       CASE WHEN race_id IN (SELECT race_id FROM pit_stops_now) THEN stopped END AS pitted,
       CAST(CASE WHEN race_id IN (SELECT race_id FROM pit_stops_now) THEN stint_number END AS INT) AS stint
FROM laps JOIN (SELECT race_id, lap, min(elapsed_ms) AS least_ms FROM laps GROUP BY ALL) USING (race_id, lap)
""")

FEED_DISAGREEMENTS_SQL = state_query(f"""
, r AS {_RESULTS}, q AS (SELECT * FROM {_QUALIFYING} WHERE driver_id IS NOT NULL),
others AS (
  SELECT race_id, driver_id FROM lap_times_now UNION ALL SELECT race_id, driver_id FROM pit_stops_now
  UNION ALL SELECT race_id, driver_id FROM qualifying_now WHERE driver_id IS NOT NULL
),
counted AS (
  SELECT r.race_id, r.driver_id, r.laps, (SELECT count(*) FROM lap_times_now l WHERE l.race_id = r.race_id AND l.driver_id = r.driver_id) AS driven
  FROM r WHERE r.race_id IN (SELECT race_id FROM lap_times_now)
)
SELECT race_id, driver_id, 'no_result' AS check_name, CAST(NULL AS BIGINT) AS result_value, count(*) AS feed_value
FROM others ANTI JOIN r USING (race_id, driver_id) GROUP BY ALL
UNION ALL SELECT race_id, driver_id, 'laps', laps, driven FROM counted WHERE laps != driven
UNION ALL SELECT race_id, driver_id, 'late_stop', r.laps, max(p.lap) FROM r JOIN pit_stops_now p USING (race_id, driver_id)
  GROUP BY race_id, driver_id, r.laps HAVING max(p.lap) > r.laps
UNION ALL SELECT race_id, driver_id, 'team', r.constructor_id, q.constructor_id FROM r JOIN q USING (race_id, driver_id)
  WHERE r.constructor_id != q.constructor_id
""")


def _versions_sql(table: str, key: str, values: str) -> str:
    """Runs of equal rows: their batch number less their count so far stays the same."""
    return f"""
SELECT '{table}' AS table_name, id, name, min(file_date) AS valid_from,
       (SELECT min(x.file_date) FROM {table} x WHERE x.file_date > max(v.file_date)) AS valid_to
FROM (
  SELECT b.{key} AS id, b.*, n - row_number() OVER (PARTITION BY {key}, {values} ORDER BY file_date) AS run
  FROM b_{table} b JOIN (SELECT file_date, row_number() OVER (ORDER BY file_date) AS n FROM (SELECT DISTINCT file_date FROM {table})) USING (file_date)
) v GROUP BY id, {values}, run"""


DIMENSION_HISTORY_SQL = state_query("\nUNION ALL".join([
    _versions_sql("circuits", "circuit_id", "circuit_ref, name, location, country, latitude, longitude, altitude"),
    _versions_sql("constructors", "constructor_id", "constructor_ref, name, nationality"),
    _versions_sql("drivers", "driver_id", "driver_ref, number, code, name, dob, nationality"),
    _versions_sql("races", "race_id", "race_year, round, circuit_id, name, race_timestamp"),
]))
