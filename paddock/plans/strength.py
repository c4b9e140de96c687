"""Separates drivers from cars: what each would score with an average partner."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.fs import checkpointed
from paddock.plans.weekend import current_results

PENALTY = 10.0
#: No limit to the number of drivers and cars.
ALL_LEVELS = 2**31 - 1


def driver_and_car_strength(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Expected score of every driver in an average car, and of every car with an average driver.

    A finish in the top ten scores 11 - position, anything else 0. A car is a team in one season.
    Strengths minimise the squared error of "mean score + driver + car" plus ``penalty`` times their
    squares, so few results move a strength little. The penalty is given to the regression as data:
    every driver and car is also seen ``penalty`` times alone with an average score. Results are
    summed up per driver and car first, so the fit handles far fewer rows than there are results.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive: without it, strengths have no single solution")
    score = F.when(F.col("position") <= 10, 11 - F.col("position")).otherwise(0)
    pairs = checkpointed(
        current_results(results).select("race_id", "driver_id", "constructor_id", score.alias("score"))
        .join(races.select("race_id", "race_year"), "race_id")
        .join(drivers.select("driver_id"), "driver_id")
        .join(constructors.select("constructor_id"), "constructor_id")
        .groupBy("driver_id", "constructor_id", "race_year").agg(F.count("*").alias("n"), F.sum("score").alias("total"))
    )
    driver = F.struct(F.lit("driver").alias("kind"), F.col("driver_id").alias("id"), F.lit(None).cast("int").alias("race_year"))
    car = F.struct(F.lit("car").alias("kind"), F.col("constructor_id").alias("id"), "race_year")

    def level(of):
        return F.concat_ws("/", of["kind"], of["id"], of["race_year"])

    alone = (
        pairs.select("n", F.explode(F.array(driver, car)).alias("level")).groupBy("level").agg(F.sum("n").alias("results"))
        .select("level.*", "results", F.array(level(F.col("level"))).alias("levels"))
    )
    names = drivers.select(F.lit("driver").alias("kind"), F.col("driver_id").alias("id"), "name").unionByName(
        constructors.select(F.lit("car").alias("kind"), F.col("constructor_id").alias("id"), "name"))
    columns = ["kind", "id", "race_year", "name", "results"]
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0]
    if mean is None:
        return alone.join(names, ["kind", "id"]).select(*columns, F.lit(None).cast("double").alias("expected_score"))

    seen = pairs.select(F.array(level(driver), level(car)).alias("levels"), F.col("n").cast("double").alias("weight"), (F.col("total") / F.col("n") - mean).alias("above"))
    drawn = alone.select("levels", F.lit(float(penalty)).alias("weight"), F.lit(0.0).alias("above"))
    coded = CountVectorizer(inputCol="levels", outputCol="features", vocabSize=ALL_LEVELS).fit(alone)
    fit = LinearRegression(labelCol="above", weightCol="weight", fitIntercept=False, solver="l-bfgs", tol=1e-12, maxIter=1000)
    model = fit.fit(coded.transform(seen.unionByName(drawn)))
    return (
        model.transform(coded.transform(alone)).join(names, ["kind", "id"])
        .select(*columns, (F.col("prediction") + mean).alias("expected_score"))
    )
