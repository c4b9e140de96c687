"""Ranking operators for standings and dominance tables.

A rank is one more than the number of rows with a better score. It is counted in two
steps over the different scores, not over the rows: first how many rows the higher
ranges of the leading score hold, then how many are ahead within the same range. No
task sorts a whole season or all drivers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns], F.lit(True))


def _with(left: DataFrame, right: DataFrame, columns: Sequence[str], added: str) -> DataFrame:
    """``left`` with a column of ``right``, which has one row per value of ``columns`` (null is a value)."""
    return left.alias("a").join(right.alias("b"), _same(columns)).select("a.*", f"b.{added}")


def rank_by(df: DataFrame, within: Sequence[str], scores: Sequence[str], width: float, name: str = "rank") -> DataFrame:
    """Competition rank by ``scores``, highest first, among the rows with the same ``within``.

    Ties share a rank and leave a gap; null scores come last. ``width`` is the extent of a
    range of the first score: it should part the scores into a few hundred ranges at most.
    """
    within, scores = list(within), list(scores)
    counts = df.groupBy(*within, *scores).agg(F.count("*").alias("_n")).withColumn("_range", F.floor(F.col(scores[0]) / F.lit(width)))
    before = Window.unboundedPreceding, -1
    ranges = counts.groupBy(*within, "_range").agg(F.sum("_n").alias("_n"))
    higher = Window.partitionBy(*within).orderBy(F.col("_range").desc_nulls_last()).rowsBetween(*before)
    ranges = ranges.withColumn("_higher", F.coalesce(F.sum("_n").over(higher), F.lit(0))).drop("_n")
    ahead = Window.partitionBy(*within, "_range").orderBy(*[F.col(s).desc_nulls_last() for s in scores]).rowsBetween(*before)
    placed = _with(counts.withColumn("_ahead", F.coalesce(F.sum("_n").over(ahead), F.lit(0))), ranges, [*within, "_range"], "_higher")
    placed = placed.select(*within, *scores, (1 + F.col("_higher") + F.col("_ahead")).cast("int").alias(name))
    return _with(df, placed, [*within, *scores], name)


def top_with_ties(ranked: DataFrame, rank_column: str, k: int) -> DataFrame:
    """Rows ranked ``k`` or better; ties can give more than ``k`` rows."""
    return ranked.where(F.col(rank_column) <= F.lit(k))


def season_rank(df: DataFrame, within: Sequence[str] = ("race_year",)) -> DataFrame:
    """Rank within a season by total points, then wins, both descending.

    NULL totals rank last.
    """
    return rank_by(df, within, ["total_points", "wins"], width=25)
