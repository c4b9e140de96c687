"""Named SQL views over the stored tables, for people who write their own queries.

The views hold no rows: each query on them reads the tables as they are then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.operators.storage import Warehouse
from paddock.plans import tables as T
from paddock.plans.analyses import DEFAULT_MIN_RACES, DRIVER, TEAM
from paddock.sources.feeds import check_batch_date

FIRST_BATCH = "2021-03-21"

RANKED = """
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INT) AS {rank}
FROM (
  SELECT {name}, count(*) AS total_races, sum(calculated_points) AS total_points, avg(calculated_points) AS avg_points
  FROM {scores} GROUP BY {name} HAVING count(*) >= {min_races}
)"""

SCORED_IN_BATCH = """
SELECT race.race_year, team.name AS team_name, result.driver_id, driver.name AS driver_name, result.race_id,
       result.position, result.points, 11 - result.position AS calculated_points
FROM {results} result
JOIN {drivers} driver ON driver.driver_id = result.driver_id
JOIN {constructors} team ON team.constructor_id = result.constructor_id
JOIN {races} race ON race.race_id = result.race_id
WHERE result.file_date = '{file_date}' AND result.position <= 10"""


def create_analysis_views(
    warehouse: Warehouse, file_date: str = FIRST_BATCH, min_driver_races: int | None = None, min_team_races: int | None = None
) -> DataFrame:
    """Name three views for the session and return ``view_name, row_count`` of each.

    ``v_dominant_drivers`` and ``v_dominant_teams`` rank by the mean score of top-ten finishes, from a
    least number of them on; ``race_result_updated`` lists the top-ten finishes last written by a batch.
    """
    tables = {spec.name: warehouse.name_in_sql(spec) for spec in (T.RESULTS, T.DRIVERS, T.CONSTRUCTORS, T.RACES)}
    scores = warehouse.name_in_sql(T.CALCULATED_RACE_RESULTS)

    def ranked(name: str, rank: str, least: int | None) -> str:
        return RANKED.format(name=name, rank=rank, scores=scores, min_races=DEFAULT_MIN_RACES[name] if least is None else int(least))

    views = {
        "v_dominant_drivers": ranked(DRIVER, "driver_rank", min_driver_races),
        "v_dominant_teams": ranked(TEAM, "team_rank", min_team_races),
        "race_result_updated": SCORED_IN_BATCH.format(file_date=check_batch_date(file_date), **tables),
    }
    for name, query in views.items():
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return warehouse.spark.sql(" UNION ALL ".join(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in views))
