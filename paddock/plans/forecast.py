"""How likely each driver is to finish in the top ten, learned from past seasons."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.latest import last_by
from paddock.plans.weekend import ENTRY, current_results

LAST_TRAINING_SEASON = 2018
#: What is known before the start; each value gets its share of top tens in the training seasons.
KNOWN = ["start", "qualified", "driver_id", "constructor_id"]
#: A value's share is drawn towards the overall one as if it had so many more starts of that kind.
PRIOR_STARTS = 10
#: Places from here on count as one.
LAST_PLACE = 40


def _log_odds(top: Column, starts: Column, share: float) -> Column:
    smooth = (top + PRIOR_STARTS * share) / (starts + PRIOR_STARTS)
    return F.log(smooth / (1 - smooth))


def _place(column: str) -> Column:
    return F.when(F.col(column).isNotNull(), F.least(F.col(column), F.lit(LAST_PLACE)))


def top_ten_forecast(results: DataFrame, qualifying: DataFrame, races: DataFrame, last_training_season: int = LAST_TRAINING_SEASON) -> DataFrame:
    """For each start after the training seasons, the probability of a top-ten finish, and the outcome.

    A logistic regression weighs how often starts from the same grid slot and qualifying place, of the
    same driver and of the same team, ended in the top ten. Training starts leave themselves out of
    these shares. Nothing that happens in a forecast season has an influence. A value never seen before,
    or a missing one, counts like the average; without training seasons every probability is one half.
    """
    qualified = last_by(qualifying, ENTRY, [F.col("file_date"), -F.col("qualify_id")]).select(*ENTRY, _place("position").alias("qualified"))
    starts = (
        current_results(results)
        .select(*ENTRY, "constructor_id", _place("grid").alias("start"), F.coalesce(F.col("position") <= 10, F.lit(False)).alias("top_ten"))
        .join(races.select("race_id", "race_year"), "race_id")
        .join(qualified, ENTRY, "left")
        .withColumn("_top", F.col("top_ten").cast("double"))
    )
    past = starts.where(F.col("race_year") <= last_training_season)
    future = starts.where(F.col("race_year") > last_training_season)
    columns = [*ENTRY, "race_year", "top_ten"]
    share = past.agg(F.avg("_top")).first()[0]
    if share is None or share in (0.0, 1.0):
        return future.select(*columns, F.lit(0.5 if share is None else share).alias("probability"))
    for name in KNOWN:
        seen = past.where(F.col(name).isNotNull()).groupBy(name).agg(F.sum("_top").alias("_tops"), F.count("*").alias("_starts"))
        itself = F.col("_starts").isNotNull()
        past = past.join(seen, name, "left").withColumn(f"{name}_odds", _log_odds(
            F.when(itself, F.col("_tops") - F.col("_top")).otherwise(0), F.when(itself, F.col("_starts") - 1).otherwise(0), share)).drop("_tops", "_starts")
        future = future.join(seen, name, "left").withColumn(f"{name}_odds", _log_odds(
            F.coalesce("_tops", F.lit(0)), F.coalesce("_starts", F.lit(0)), share)).drop("_tops", "_starts")
    features = VectorAssembler(inputCols=[f"{name}_odds" for name in KNOWN], outputCol="features")
    model = LogisticRegression(labelCol="_top", regParam=0.001).fit(features.transform(past))
    return model.transform(features.transform(future)).select(*columns, vector_to_array("probability")[1].alias("probability"))
