"""Purchase propensity: how likely each user is to buy in a coming month.

Everything is cut by time. A user's features for a month come only from earlier months; the model
learns from past months whose purchases are known, and is then applied to the coming one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules as R
from ..session import stage

LEARNED_MONTHS = 3
_WINDOWS = (1, 2, 3, 6)
_COUNTS = ("purchases", "actions", "score", "days")


def monthly_behaviour(fact: DataFrame) -> DataFrame:
    """Per user and month (months since year 0): purchases, actions, score and active days."""
    month = F.substring("action_time", 1, 4).cast("int") * 12 + F.substring("action_time", 6, 2).cast("int") - 1
    return (fact.filter(F.col("action_time").isNotNull())
            .groupBy("user_id", month.alias("month"), F.substring("action_time", 9, 2).alias("day"))
            .agg(F.count(F.when(F.col("action") == R.PURCHASE, 1)).alias("purchases"), F.count(F.lit(1)).alias("actions"),
                 F.coalesce(F.sum("action_score"), F.lit(0)).alias("score"))
            .groupBy("user_id", "month")
            .agg(*[F.sum(c).alias(c) for c in _COUNTS[:3]], F.count(F.lit(1)).alias("days")))


def features(monthly: DataFrame, month: int) -> DataFrame:
    """What was known of every user before ``month``: counts over recent months, and their first and last month."""
    ago = month - F.col("month")
    recent = [F.log1p(F.coalesce(F.sum(F.when(ago <= w, F.col(c))), F.lit(0)).cast("double")).alias(f"{c}_{w}")
              for c in _COUNTS for w in _WINDOWS]
    active = [F.max(F.when((ago == w) & (F.col("purchases") > 0), 1).otherwise(0)).alias(f"bought_{w}") for w in (1, 2, 3)]
    return monthly.filter(F.col("month") < month).groupBy("user_id").agg(
        *recent, *active, F.log1p(F.sum("purchases").cast("double")).alias("purchases_ever"),
        F.log1p(F.min(ago).cast("double")).alias("since_last"), F.log1p(F.max(ago).cast("double")).alias("since_first"))


def fit(monthly: DataFrame, month: int, learned_months: int = LEARNED_MONTHS) -> PipelineModel | None:
    """A logistic regression of the purchases in the months before ``month``; None where no month has a history.

    Its probabilities are calibrated over the learned months: their mean is the share of users who purchased.
    """
    examples = None
    for known in range(month - learned_months, month):
        bought = monthly.filter((F.col("month") == known) & (F.col("purchases") > 0)).select("user_id", F.lit(1.0).alias("label"))
        rows = features(monthly, known).join(bought, "user_id", "left").fillna(0.0, ["label"])
        examples = rows if examples is None else examples.unionByName(rows)
    examples = stage(examples, "propensity-examples")
    if examples.isEmpty():
        return None
    inputs = [c for c in examples.columns if c not in ("user_id", "label")]
    return Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"),
                            LogisticRegression(regParam=0.001, maxIter=50)]).fit(examples)


def predict(model: PipelineModel | None, monthly: DataFrame, month: int) -> DataFrame:
    """The probability of a purchase in ``month`` for every user seen before; 0.5 without a model."""
    known = features(monthly, month)
    if model is None:
        return known.select("user_id", F.lit(0.5).alias("purchase_probability"))
    return model.transform(known).select("user_id", vector_to_array("probability")[1].alias("purchase_probability"))
