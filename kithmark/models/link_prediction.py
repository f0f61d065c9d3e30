"""Predict whether a recommendation will be accepted, using later friendships as labels."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, ln, log2, rint

from kithmark.models import logistic
from kithmark.operators.graph.lists import explode_friends, user_appearances
from kithmark.operators.graph.recommend import top_candidates
from kithmark.plans.scratch import materialize, save

FEATURES = (
    "log_mutual",
    "log_slot",
    "log_user_size",
    "log_candidate_size",
    "overlap",
    "is_self",
)

_PAIR_COLUMNS = ["user_id", "candidate_id"]


def candidate_features(lists: DataFrame) -> DataFrame:
    """Compute ``mutual_count`` and :data:`FEATURES` for each recommendation, using only the graph.

    Counts are bucketed on a log scale. This keeps the number of distinct examples small for any
    graph size, so training can iterate over weighted examples instead of all recommendations.
    """
    in_degree = _round_log_scale(col("entries_in"), steps_per_doubling=2)
    in_degrees = save(
        user_appearances(lists).select("user_id", in_degree.alias("size"))
    ).for_join()
    mutual_count = _round_log_scale(col("mutual_count"), steps_per_doubling=4)
    return (
        top_candidates(lists)
        .join(in_degrees.toDF("user_id", "user_size"), "user_id")
        .join(in_degrees.toDF("candidate_id", "candidate_size"), "candidate_id")
        .select(
            *_PAIR_COLUMNS,
            "mutual_count",
            ln(mutual_count).alias("log_mutual"),
            ln("slot").alias("log_slot"),
            ln("user_size").alias("log_user_size"),
            ln("candidate_size").alias("log_candidate_size"),
            (
                mutual_count / (mutual_count + col("user_size") + col("candidate_size"))
            ).alias("overlap"),
            (col("user_id") == col("candidate_id")).cast("double").alias("is_self"),
        )
    )


def labelled_examples(lists: DataFrame, future_lists: DataFrame) -> DataFrame:
    """Label :func:`candidate_features` rows as ``accepted`` if the user lists the candidate in ``future_lists``.

    Both directions of a pair get the same ``held_out`` flag to prevent label leakage.
    """
    positives = (
        explode_friends(future_lists)
        .toDF(*_PAIR_COLUMNS)
        .distinct()
        .withColumn("accepted", lit(True))
    )
    return materialize(
        candidate_features(lists)
        .join(positives, _PAIR_COLUMNS, "left")
        .fillna(False, ["accepted"])
        .withColumn("held_out", logistic.is_held_out(least(*_PAIR_COLUMNS)))
    )


def train(examples: DataFrame, path: str) -> PipelineModel:
    """Fit a model on the training split and save it to ``path``."""
    train_df = examples.filter(~col("held_out")).withColumn("label", col("accepted"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return logistic.fit(
        train_df,
        assembler,
        dict.fromkeys(FEATURES, lit(0.0)),
        prior_variance=4.0,
        path=path,
    )


def score(model: PipelineModel, candidates: DataFrame) -> DataFrame:
    """Add each candidate's acceptance ``probability`` and drop the feature columns."""
    return logistic.with_probability(model, candidates).drop(*FEATURES)


def evaluate_held_out(predictions: DataFrame) -> DataFrame:
    """Compute the held-out ``auc`` of the model and of the mutual friend count baseline."""
    return logistic.roc_auc(
        predictions.filter("held_out"), "accepted", ["probability", "mutual_count"]
    )


def _round_log_scale(count: Column, steps_per_doubling: int) -> Column:
    return F.pow(2, rint(log2(count) * steps_per_doubling) / steps_per_doubling)
