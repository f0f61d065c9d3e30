"""Shared helpers for training, scoring and evaluating logistic regression models."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    ln,
    try_divide,
    when,
)

from kithmark.plans.ordering import with_running_total
from kithmark.plans.scratch import materialize
from kithmark.sources.outputs import check_model_path

_MIN_PROBABILITY = 1e-9


def is_held_out(key: Column) -> Column:
    """Return a predicate that deterministically assigns one in five keys to the held-out split."""
    return key % 5 == 0


def fit(
    examples: DataFrame,
    encoder: Transformer,
    neutral_features: dict[str, Column],
    prior_variance: float,
    path: str,
) -> PipelineModel:
    """Fit a logistic regression with a Gaussian prior to a boolean ``label`` and save it to ``path``.

    Duplicate examples are aggregated into weighted rows, so each optimizer iteration scans only
    distinct examples. One synthetic example per class is added, using ``neutral_features``, to keep
    the model well defined when the input is empty or contains a single class.
    """
    check_model_path(examples.sparkSession, path)
    synthetic_rows = examples.sparkSession.range(2, numPartitions=1).select(
        *(value.alias(name) for name, value in neutral_features.items()),
        (col("id") == 1).alias("label")
    )
    grouped = (
        examples.select(*synthetic_rows.columns)
        .union(synthetic_rows)
        .groupBy(*synthetic_rows.columns)
    )
    weighted_examples = materialize(
        grouped.agg(count("*").cast("double").alias("weight"))
    )
    estimator = LogisticRegression(
        weightCol="weight",
        probabilityCol="probabilities",
        regParam=1
        / (prior_variance * weighted_examples.agg(F.sum("weight")).first()[0]),
        standardization=False,
        tol=1e-5,
    )
    encoded_examples = encoder.transform(
        weighted_examples.withColumn("label", col("label").cast("double"))
    )
    PipelineModel([encoder, estimator.fit(encoded_examples)]).write().overwrite().save(
        path
    )
    # Reload to drop the training summary, which references the session and cannot be serialized to executors.
    return PipelineModel.load(path)


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability``, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(col("probabilities"))[1]
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(df).select(*df.columns, clipped.alias("probability"))


def log_loss(label: Column, probability: Column) -> Column:
    """Return an aggregate expression for the mean log loss, using the natural logarithm."""
    return avg(-ln(when(label, probability).otherwise(1 - probability)))


def roc_auc(df: DataFrame, label_col: str, score_cols: list[str]) -> DataFrame:
    """Compute the exact ROC ``auc`` of each score column, identified by ``predictor``.

    Ties count as 0.5. The AUC is null unless both classes are present.
    """
    wide_df = df.select(label_col, *(col(name).cast("double") for name in score_cols))
    long_df = wide_df.unpivot(label_col, score_cols, "predictor", "score")
    counts_by_score = long_df.groupBy("predictor", "score").agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    concordant = col("positives") * (col("running") - col("negatives") / 2)
    return (
        with_running_total(
            counts_by_score, col("negatives"), ["score"], by=["predictor"]
        )
        .groupBy("predictor")
        .agg(
            try_divide(
                F.sum(concordant),
                F.sum("positives").cast("double") * F.sum("negatives"),
            ).alias("auc")
        )
    )
