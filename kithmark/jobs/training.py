"""Jobs that train models and save them for later scoring."""

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from kithmark.models import link_prediction, run_failure, run_time
from kithmark.operators.graph.lists import clean_lists
from kithmark.plans.scratch import materialize
from kithmark.sources import filesystem
from kithmark.sources.outputs import write_table
from kithmark.sources.tables import read_table

logger = logging.getLogger(__name__)


def train_link_model(
    spark: SparkSession, lists: str, updates: str, folder: str
) -> DataFrame:
    """Train a link prediction model on labels from later updates, and return all scored recommendations.

    Writes ``model`` and ``quality.json`` (held-out AUC of the model and the mutual-count baseline) to ``folder``.
    """
    filesystem.check_job_paths(spark, [lists, updates], folder)
    examples_df = link_prediction.labelled_examples(
        clean_lists(read_table(spark, lists, "friend_lists")),
        clean_lists(read_table(spark, updates, "friend_list_updates")),
    )
    model = link_prediction.train(examples_df, f"{folder}/model")
    scored_df = materialize(link_prediction.score(model, examples_df))
    _report_metrics(link_prediction.evaluate_held_out(scored_df), folder)
    return scored_df


def score_links(spark: SparkSession, lists: str, folder: str, output: str) -> DataFrame:
    """Score any graph's recommendations with a saved link model and write them with their ``probability``."""
    filesystem.check_job_paths(spark, [lists, f"{folder}/model"], output)
    candidates_df = link_prediction.candidate_features(
        clean_lists(read_table(spark, lists, "friend_lists"))
    )
    return write_table(
        link_prediction.score(PipelineModel.load(f"{folder}/model"), candidates_df),
        output,
    )


def train_failure_model(
    spark: SparkSession, runs: str, catalog: str, folder: str
) -> DataFrame:
    """Train a model to predict run failures, and return all scored runs.

    Writes ``model`` and ``quality.json`` (held-out loss of the model and a baseline) to ``folder``.
    """
    filesystem.check_job_paths(spark, [runs, catalog], folder)
    examples_df = run_failure.labelled_examples(
        read_table(spark, runs, "run_records"),
        read_table(spark, catalog, "dataset_catalog"),
    )
    model = run_failure.train(examples_df, f"{folder}/model")
    scored_df = run_failure.score(model, examples_df)
    _report_metrics(run_failure.held_out_quality(scored_df), folder)
    return scored_df.drop(*run_failure.FEATURES)


def train_time_model(
    spark: SparkSession, runs: str, catalog: str, output: str
) -> DataFrame:
    """Fit each method's overhead and cost per MiB, and write them as a Parquet table."""
    filesystem.check_job_paths(spark, [runs, catalog], output)
    coefficients_df = run_time.fit(
        read_table(spark, runs, "run_records"),
        read_table(spark, catalog, "dataset_catalog"),
    )
    return write_table(coefficients_df, output)


def _report_metrics(metrics_df: DataFrame, folder: str) -> None:
    metrics = [row.asDict() for row in metrics_df.collect()]
    filesystem.write_small_file(
        metrics_df.sparkSession, f"{folder}/quality.json", json.dumps(metrics, indent=2)
    )
    logger.info("held-out quality: %s", metrics)
