"""Predict a run's failure probability from its method and input size."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit

from kithmark.functions.runs import size_class, succeeded
from kithmark.models import logistic
from kithmark.plans.scratch import materialize

FEATURES = ("method", "size_class", "method_and_size")


def with_features(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add :data:`FEATURES` to a DataFrame with ``dataset`` and ``method`` columns."""
    return (
        runs.join(catalog, "dataset", "left")
        .withColumn("size_class", size_class(col("size_bytes")))
        .withColumn("method_and_size", concat_ws("/", "method", "size_class"))
    )


def labelled_examples(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each run's features and ``failed`` label. The ``held_out`` split is assigned by campaign."""
    return with_features(runs, catalog).select(
        "run_id",
        (~succeeded()).alias("failed"),
        logistic.is_held_out(col("campaign_id")).alias("held_out"),
        *FEATURES,
    )


def train(examples: DataFrame, path: str) -> PipelineModel:
    """Fit a model on the training split and save it to ``path``."""
    train_df = examples.filter(~col("held_out")).withColumn("label", col("failed"))
    # Feature hashing needs no method vocabulary, and unseen methods are scored by their size class.
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2**14
    )
    null_features = dict.fromkeys(FEATURES, lit(None).cast("string"))
    return logistic.fit(train_df, hasher, null_features, prior_variance=1.0, path=path)


def score(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """Add the failure ``probability`` to featurized runs, scoring each distinct feature combination once."""
    predictions = materialize(
        logistic.with_probability(model, runs.select(*FEATURES).distinct())
    )
    return runs.join(predictions, list(FEATURES)).select(*runs.columns, "probability")


def held_out_quality(predictions: DataFrame) -> DataFrame:
    """Compute ``model_loss`` and ``baseline_loss`` on the held-out split.

    The baseline predicts the Laplace-smoothed failure rate per method and size class.
    """
    group_cols = ["method", "size_class"]
    smoothed_rate = (count_if("failed") + 1) / (count("*") + 2)
    baseline_rates = (
        predictions.filter(~col("held_out"))
        .groupBy(*group_cols)
        .agg(smoothed_rate.alias("rate"))
    )
    return (
        predictions.filter("held_out")
        .join(materialize(baseline_rates), group_cols, "left")
        .agg(
            count("*").alias("runs"),
            logistic.log_loss(col("failed"), col("probability")).alias("model_loss"),
            logistic.log_loss(col("failed"), coalesce("rate", lit(0.5))).alias(
                "baseline_loss"
            ),
        )
    )
