"""Dominance analyses over the top-ten scoring table (calculated_race_results).

The measures of a driver or team are ``total_races`` (its number of scored
top-ten finishes, so a team can add several per race), ``total_points`` (the
sum of ``calculated_points``) and ``avg_points`` (their mean). Names compare
exactly, and a NULL name is one group.

Every analysis aggregates first and ranks after, over the different means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_by, top_with_ties

DRIVER = "driver_name"
TEAM = "team_name"

DEFAULT_MIN_RACES = {DRIVER: 50, TEAM: 100}
DEFAULT_TOP = {DRIVER: 10, TEAM: 5}
DEFAULT_PERIODS: tuple[tuple[int, int], ...] = ((2011, 2020), (2001, 2010))
#: Means lie between 1 and 10; ranks are counted within ranges of this extent.
AVERAGE_RANGE = 0.05
RANK_NAME = {DRIVER: "driver_rank", TEAM: "team_rank"}


def measures(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """total_races, total_points and avg_points per group."""
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )


def _best_first(df: DataFrame, *leading) -> DataFrame:
    return df.orderBy(*leading, F.col("avg_points").desc())


def dominant(scored: DataFrame, entity: str, min_races: int | None = None) -> DataFrame:
    """Groups with at least ``min_races`` scored finishes, best mean first."""
    min_races = DEFAULT_MIN_RACES[entity] if min_races is None else min_races
    kept = measures(scored, [entity]).where(F.col("total_races") >= F.lit(min_races))
    return _best_first(kept)


def dominant_in_periods(
    scored: DataFrame,
    entity: str,
    periods: Sequence[tuple[int, int]] = DEFAULT_PERIODS,
    min_races: int | None = None,
) -> DataFrame:
    """:func:`dominant` within each span of seasons, in one pass.

    Each row is tagged with every period containing its season (an array
    built from the parameters, then exploded), so the scan and the
    aggregation are shared by all periods and no join is needed. The
    threshold applies inside each period.
    """
    min_races = DEFAULT_MIN_RACES[entity] if min_races is None else min_races
    year = F.col("race_year")
    tags = F.array(
        *[
            F.when(year.between(lo, hi), F.struct(F.lit(i).alias("i"), F.lit(lo).alias("from_year"), F.lit(hi).alias("to_year")))
            for i, (lo, hi) in enumerate(periods)
        ]
    )
    tagged = scored.select(
        F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("_p"), entity, "calculated_points"
    ).select("_p.*", entity, "calculated_points")
    kept = measures(tagged, ["i", "from_year", "to_year", entity]).where(F.col("total_races") >= F.lit(min_races))
    return (
        _best_first(kept, F.col("i"))
        .select(
            F.col("from_year").cast("int"),
            F.col("to_year").cast("int"),
            entity,
            "total_races",
            "total_points",
            "avg_points",
        )
    )


def ranked(scored: DataFrame, entity: str, min_races: int | None = None) -> DataFrame:
    """:func:`dominant` plus a rank by mean (ties share a rank, leave a gap).

    Groups below the threshold are removed before ranking and use up no rank.
    """
    return _best_first(rank_by(dominant(scored, entity, min_races), [], ["avg_points"], AVERAGE_RANGE, RANK_NAME[entity]))


def top_by_season(
    scored: DataFrame, entity: str, k: int | None = None, min_races: int | None = None
) -> DataFrame:
    """Season-by-season measures of the all-time top ``k`` (ties included).

    The leaders are a semi-join key set: one row per ranked name, bounded by
    the number of drivers or teams, not by the number of results. No
    per-season threshold. Sorted by season, then mean descending.
    """
    k = DEFAULT_TOP[entity] if k is None else k
    leaders = top_with_ties(ranked(scored, entity, min_races), RANK_NAME[entity], k).select(entity)
    rows = scored.join(leaders, entity, "left_semi")
    return _best_first(measures(rows, ["race_year", entity]), F.col("race_year").asc())


def dominant_by_decade(scored: DataFrame, entity: str, min_races: int | None = None) -> DataFrame:
    """Dominance per decade (1950, 1960, ...), threshold and rank inside each decade."""
    min_races = DEFAULT_MIN_RACES[entity] if min_races is None else min_races
    decade = (F.col("race_year") - F.col("race_year") % 10).cast("int")
    tagged = scored.select(decade.alias("decade"), entity, "calculated_points")
    kept = measures(tagged, ["decade", entity]).where(F.col("total_races") >= F.lit(min_races))
    out = rank_by(kept, ["decade"], ["avg_points"], AVERAGE_RANGE, "decade_rank")
    return out.select("decade", entity, "total_races", "total_points", "avg_points", "decade_rank").orderBy("decade", F.col("avg_points").desc())
