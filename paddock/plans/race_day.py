"""Reports on speed and places: qualifying against the finish, fastest laps, pit stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.latest import last_by


def qualifying_to_finish(qualifying: DataFrame, results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per race and driver, the places gained between qualifying and the finish.

    Of several rows, the one of the latest batch with the lowest id counts. A driver
    without a place on either side has no gain.
    """
    key = ["race_id", "driver_id"]
    start = last_by(qualifying, key, [F.col("file_date"), -F.col("qualify_id")]).select(*key, F.col("position").alias("qualifying_position"))
    finish = last_by(results, key, [F.col("file_date"), -F.col("result_id")]).select(*key, F.col("position").alias("finishing_position"))
    return (
        start.join(finish, key)
        .join(races.select("race_id", "race_year"), "race_id")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .select(*key, "race_year", "driver_name", "qualifying_position", "finishing_position",
                (F.col("qualifying_position") - F.col("finishing_position")).alias("places_gained"))
    )


def fastest_lap_leaders(lap_times: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per season, drivers by the number of races in which they drove the fastest lap.

    Drivers who share a race's fastest time all count; ties share a rank and leave a gap.
    """
    best = lap_times.groupBy("race_id", "driver_id").agg(F.min("milliseconds").alias("best"))
    fastest = best.groupBy("race_id").agg(F.min("best").alias("fastest"))
    seasons = (
        best.join(fastest, "race_id").join(races.select("race_id", "race_year"), "race_id")
        .groupBy("race_year", "driver_id")
        .agg(F.count_if(F.col("best") == F.col("fastest")).alias("fastest_laps"), F.min("best").alias("best_lap_ms"))
        .where("fastest_laps > 0")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
    )
    # ranks are worked out over the distinct numbers of fastest laps, not over drivers
    ahead = Window.partitionBy("_year").orderBy(F.desc("_laps")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        seasons.groupBy(F.col("race_year").alias("_year"), F.col("fastest_laps").alias("_laps")).agg(F.count("*").alias("n"))
        .withColumn("rank", (1 + F.coalesce(F.sum("n").over(ahead), F.lit(0))).cast("int"))
    )
    same = F.col("race_year").eqNullSafe(F.col("_year")) & (F.col("fastest_laps") == F.col("_laps"))
    return seasons.join(ranks, same).select("race_year", "driver_id", "driver_name", "fastest_laps", "best_lap_ms", "rank")


def pit_stop_trend(pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, the number of pit stops, their median time and the longest."""
    return (
        pit_stops.join(races.select("race_id", "race_year"), "race_id")
        .groupBy("race_year")
        .agg(F.count("*").alias("stops"), F.median("milliseconds").alias("median_stop_ms"), F.max("milliseconds").alias("longest_stop_ms"))
        .orderBy("race_year")
    )
