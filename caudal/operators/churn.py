"""The chance that a customer stops transacting, learned from earlier cutoffs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.features import FEATURE_NAMES, raw_feature_columns

INPUTS = [*FEATURE_NAMES, "never_approved"]


def model_inputs(examples: DataFrame) -> DataFrame:
    """``examples`` with the vector ``inputs``: every feature as its distance from the mean of the
    same cutoff, in standard deviations.

    Counts and sums go back to the first transaction and so rise from cutoff to cutoff; compared
    within a cutoff they mean the same at each. What a customer without an approved transaction
    lacks is taken as the mean, and ``never_approved`` tells it."""
    raw = examples.withColumns(raw_feature_columns() | {"never_approved": (F.col("frequency") == 0).cast("double")})
    # One row per cutoff, however many customers there are.
    usual = raw.groupBy("cutoff").agg(*[f(c).alias(f"{c}_{kind}") for c in INPUTS for kind, f in (("mean", F.avg), ("std", F.stddev_pop))])
    placed = raw.join(F.broadcast(usual), "cutoff")
    scaled = placed.withColumns({c: F.coalesce((F.col(c) - F.col(f"{c}_mean")) / F.nullif(F.col(f"{c}_std"), F.lit(0.0)), F.lit(0.0)) for c in INPUTS})
    return VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(scaled).select(*examples.columns, "inputs")


def fit_churn(examples: DataFrame) -> LogisticRegressionModel | None:
    """A logistic regression of ``churned``; None without examples."""
    if examples.isEmpty():
        return None
    learner = LogisticRegression(featuresCol="inputs", labelCol="label", regParam=1e-3, standardization=False, maxIter=100)
    return learner.fit(model_inputs(examples).withColumn("label", F.col("churned").cast("double")))


def churn_probabilities(model: LogisticRegressionModel | None, examples: DataFrame) -> DataFrame:
    """``global_customer_id`` and ``churn_probability`` of each row; null without a model. ``examples``
    must hold all customers of a cutoff, as they are compared with each other."""
    if model is None:
        return examples.select("global_customer_id", F.lit(None).cast("double").alias("churn_probability"))
    # Six places: what lies beyond depends on the order in which tasks are summed up.
    return model.transform(model_inputs(examples)).select(
        "global_customer_id", F.round(vector_to_array("probability")[1], 6).alias("churn_probability"))
