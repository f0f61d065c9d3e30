"""Tests for noisy-OR toxicity scoring, sentence attribution, and accuracy on held-out labels. Insults are fake."""

import math
import random

import pytest

from kithmark.llm import queries
from kithmark.llm.toxicity import (
    ToxicityModel,
    Training,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    read_table_rows,
    table,
    with_conflicting_columns,
)

MODEL = ToxicityModel(-12.0, {"zorx": 12.0, "quëx*": 15.0})


def sigmoid(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    text = "Héllo 😀 v2.0 here. You ZORX, zorx!\nfine? “Quëxish” folk"
    row = (
        score_toxicity(make_documents(spark, ["öther. zorx", text]), MODEL)
        .filter("doc_id = 1")
        .first()
    )
    assert row.score == pytest.approx(
        1 - (1 - sigmoid(-12)) ** 2 * (1 - sigmoid(0)) * (1 - sigmoid(3))
    )
    assert [text[start:end] for start, end, _ in row.offending] == [
        "You ZORX, zorx",
        "Quëxish” folk",
    ]
    assert [sentence.score for sentence in row.offending] == pytest.approx(
        [sigmoid(0), sigmoid(3)]
    )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        generate_text(1, 60_000) + " quëxing",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "score", "offending"
    )
    scores = [row.score for row in sorted(score_toxicity(docs_df, MODEL).collect())]
    assert scores[:4] == [0, 0, 0, 0] and max(scores[:-1]) < 0.1 and scores[-1] > 0.9
    non_toxic_df = drop_toxic(docs_df, MODEL)
    assert get_physical_plan(non_toxic_df).count("ArrowEvalPython") == 1
    assert sorted(non_toxic_df.collect()) == sorted(docs_df.collect())[:-1]


@pytest.mark.parametrize(
    "training", [Training(), Training(max_examples=150, max_cues=50, max_hits=400)]
)
def test_learns_sentence_attribution_from_document_labels(spark, training):
    rng = random.Random(3)
    insults = [
        f"{generate_text(n, 4)} xuqz{rng.choice(['ab', 'el', 'ik', 'om', 'ut'])}."
        for n in range(300)
    ]
    texts = [
        f"{generate_text(1000 + n, 45)} {insults[n] * (n % 4 == 0)} {generate_text(2000 + n, 45)}"
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(300)),
        (1, None),
        (2, 0),
        (300, 1),
        (None, 1),
        (999, 1),
    ]
    labels_df = table(spark, "doc_id long, toxic int", labels)
    model = train_toxicity(
        make_documents(spark, [*texts, None]), labels_df, training=training
    )

    unseen_text = f"{generate_text(5000, 90)} What a xuqzer. {generate_text(5001, 90)}"
    toxic_row, non_toxic_row = sorted(
        score_toxicity(
            make_documents(spark, [unseen_text, generate_text(5002, 5000)]), model
        ).collect()
    )
    assert toxic_row.score > 0.7 > non_toxic_row.score
    assert [unseen_text[start:end] for start, end, _ in toxic_row.offending] == [
        "What a xuqzer"
    ]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 1)], [(0, None)], [(1, 1), (2, 0)]], ids=str
)
def test_insufficient_labels_produce_empty_model(spark, labels):
    docs_df = make_documents(spark, [None, "some words", "other things"])
    model = train_toxicity(docs_df, table(spark, "doc_id long, toxic int", labels))
    assert not model.weights and drop_toxic(docs_df, model).count() == 3


def test_precision_and_recall_on_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert len(rows) == len(read_table_rows(medium_dir, "documents"))
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.75 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))
