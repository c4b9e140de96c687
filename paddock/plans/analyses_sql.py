"""Expected-result SQL (DuckDB dialect) for the dominance analyses, used by the tests.

Each statement restates an analysis of :mod:`paddock.plans.analyses` over the
raw feed tables, on top of the state defined in
:mod:`paddock.plans.replay_sql`.
"""

from __future__ import annotations

from paddock.plans.replay_sql import state_query


def _measures(group: str) -> str:
    return (
        f"SELECT {group}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points, "
        "avg(calculated_points) AS avg_points FROM calculated_now"
    )


def dominant_sql(entity: str, min_races: int) -> str:
    return state_query(
        f"{_measures(entity)} GROUP BY {entity} HAVING count(*) >= {min_races} ORDER BY avg_points DESC"
    )


def periods_sql(entity: str, min_races: int) -> str:
    return state_query(
        f"""
SELECT p.from_year, p.to_year, c.{entity}, count(*) AS total_races,
       CAST(sum(c.calculated_points) AS BIGINT) AS total_points, avg(c.calculated_points) AS avg_points
FROM calculated_now c
JOIN (VALUES (0, 2011, 2020), (1, 2001, 2010)) AS p(i, from_year, to_year)
  ON c.race_year BETWEEN p.from_year AND p.to_year
GROUP BY p.i, p.from_year, p.to_year, c.{entity}
HAVING count(*) >= {min_races}
ORDER BY p.i, avg_points DESC"""
    )


def ranked_sql(entity: str, rank_name: str, min_races: int) -> str:
    return state_query(
        f"""
SELECT {entity}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS {rank_name}
FROM calculated_now GROUP BY {entity} HAVING count(*) >= {min_races}
ORDER BY avg_points DESC"""
    )


def top_by_season_sql(entity: str, min_races: int, k: int) -> str:
    return state_query(
        f"""
, leaders AS (
  SELECT {entity}, rank() OVER (ORDER BY avg(calculated_points) DESC) AS r
  FROM calculated_now GROUP BY {entity} HAVING count(*) >= {min_races})
SELECT race_year, {entity}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated_now
WHERE {entity} IN (SELECT {entity} FROM leaders WHERE r <= {k})
GROUP BY race_year, {entity}
ORDER BY race_year, avg_points DESC"""
    )


def by_decade_sql(entity: str, min_races: int) -> str:
    return state_query(
        f"""
SELECT CAST(race_year - race_year % 10 AS INTEGER) AS decade, {entity}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points,
       CAST(rank() OVER (PARTITION BY race_year - race_year % 10 ORDER BY avg(calculated_points) DESC) AS INTEGER)
         AS decade_rank
FROM calculated_now GROUP BY race_year - race_year % 10, {entity} HAVING count(*) >= {min_races}
ORDER BY decade, avg_points DESC"""
    )


DOMINANT_DRIVERS_SQL = dominant_sql("driver_name", 50)
DOMINANT_TEAMS_SQL = dominant_sql("team_name", 100)
DOMINANT_DRIVERS_PERIOD_SQL = periods_sql("driver_name", 50)
DOMINANT_TEAMS_PERIOD_SQL = periods_sql("team_name", 100)
RANKED_DRIVERS_SQL = ranked_sql("driver_name", "driver_rank", 50)
RANKED_TEAMS_SQL = ranked_sql("team_name", "team_rank", 100)
TOP_DRIVERS_BY_SEASON_SQL = top_by_season_sql("driver_name", 50, 10)
TOP_TEAMS_BY_SEASON_SQL = top_by_season_sql("team_name", 100, 5)
DOMINANT_DRIVERS_BY_DECADE_SQL = by_decade_sql("driver_name", 50)
DOMINANT_TEAMS_BY_DECADE_SQL = by_decade_sql("team_name", 100)
