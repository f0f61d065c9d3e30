"""Tests for the models, including their accuracy on held-out data."""

import json
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel

from kithmark.jobs import training
from kithmark.models import logistic, run_failure, run_time
from kithmark.plans.scratch import get_checkpoint_folder
from kithmark.sources import filesystem
from kithmark.sources.tables import load_table, table_path
from tests.support.comparing import assert_same_rows


def compute_auc(scores: list, labels: list) -> float:
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    differences = scores[labels][:, None] - scores[~labels]
    return ((differences > 0) + (differences == 0) / 2).mean()


def test_auc_gives_ties_half_credit(spark):
    rows = [(True, 3), (True, 2), (False, 2), (False, 1), (True, 1), (False, 0)]
    result = logistic.roc_auc(
        spark.createDataFrame(rows, "label boolean, guess int"), "label", ["guess"]
    )
    assert_same_rows(
        result,
        [("guess", compute_auc([row[1] for row in rows], [row[0] for row in rows]))],
    )


def test_link_model_held_out_auc_is_no_worse_than_mutual_count_baseline(
    spark, tmp_path, medium_dir
):
    lists = table_path(medium_dir, "friend_lists")
    updates = table_path(medium_dir, "friend_list_updates")
    rows = training.train_link_model(
        spark, lists, updates, str(tmp_path / "links")
    ).collect()
    test_set = [row for row in rows if row.held_out]
    train_set = [row for row in rows if not row.held_out]
    labels = [row.accepted for row in test_set]
    expected = {
        name: compute_auc([row[name] for row in test_set], labels)
        for name in ("probability", "mutual_count")
    }
    assert expected["probability"] >= expected["mutual_count"] - 0.01
    acceptance_rate = np.mean([row.accepted for row in train_set])
    assert np.mean([row.probability for row in test_set]) == pytest.approx(
        acceptance_rate, rel=0.3
    )
    metrics = json.loads((tmp_path / "links" / "quality.json").read_text())
    assert {row["predictor"]: row["auc"] for row in metrics} == pytest.approx(expected)

    rescored_df = training.score_links(
        spark, lists, str(tmp_path / "links"), str(tmp_path / "scored")
    )
    assert_same_rows(rescored_df, [(*row[:3], row.probability) for row in rows])


def test_failure_model_log_loss_is_no_worse_than_smoothed_rate_baseline(
    spark, tmp_path, medium_dir
):
    runs = table_path(medium_dir, "run_records")
    catalog = table_path(medium_dir, "dataset_catalog")
    rows = training.train_failure_model(spark, runs, catalog, str(tmp_path)).collect()
    losses = [
        -math.log(row.probability if row.failed else 1 - row.probability)
        for row in rows
        if row.held_out
    ]
    [metrics] = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["model_loss"] == pytest.approx(np.mean(losses))
    assert metrics["model_loss"] <= metrics["baseline_loss"] + 0.005

    input_df = spark.createDataFrame(
        [("unlisted", "legacy"), ("unlisted", "unseen")],
        "dataset string, method string",
    )
    features_df = run_failure.with_features(
        input_df, load_table(spark, medium_dir, "dataset_catalog")
    )
    scored_df = run_failure.score(
        PipelineModel.load(str(tmp_path / "model")), features_df
    )
    probabilities = dict(scored_df.select("method", "probability").collect())
    assert 0 < probabilities["unseen"] < probabilities["legacy"] < 1


def test_held_out_labels_do_not_leak_into_failure_model(spark, tmp_path, odd_dir):
    runs_df = load_table(spark, odd_dir, "run_records")
    catalog_df = load_table(spark, odd_dir, "dataset_catalog")
    examples_df = run_failure.labelled_examples(runs_df, catalog_df)
    flipped_df = examples_df.withColumn(
        "failed", examples_df.failed != examples_df.held_out
    )
    model_a, model_b = (
        run_failure.train(df, str(tmp_path / "model")).stages[-1]
        for df in (examples_df, flipped_df)
    )
    assert model_a.coefficients.toArray() == pytest.approx(
        model_b.coefficients.toArray(), abs=1e-6
    )


def test_run_time_model_fits_linear_relationship(spark):
    schema = (
        "dataset string, method string, execution_time_seconds double, success boolean"
    )
    runs_df = spark.createDataFrame(
        [("a", "m", 12.0, True), ("b", "m", 16.0, True)], schema
    )
    catalog_df = spark.createDataFrame(
        [("a", 2**20), ("b", 3 * 2**20)], "dataset string, size_bytes bigint"
    )
    input_df = spark.createDataFrame(
        [("m", 10 * 2**20), ("other", 1)], "method string, size_bytes bigint"
    )
    predictions_df = run_time.predict(run_time.fit(runs_df, catalog_df), input_df)
    assert_same_rows(predictions_df.drop("size_bytes"), [("m", 30.0), ("other", None)])


def test_higher_overhead_method_breaks_even_only_with_lower_cost_per_mib(spark):
    rows = [("shell", 1.0, 0.5), ("cluster", 31.0, 0.2), ("worse", 2.0, 0.5)]
    coefficients_df = spark.createDataFrame(
        rows, "method string, overhead_seconds double, seconds_per_mib double"
    )
    assert_same_rows(
        run_time.break_even(coefficients_df),
        [("cluster", "shell", 100.0), ("worse", "shell", None)],
    )


def get_shuffled_and_saved_bytes(spark):
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    shuffle_write_bytes = (
        jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()
    )
    return shuffle_write_bytes + filesystem.size_bytes(
        spark, get_checkpoint_folder(spark)
    )
