"""Score documents for toxicity and locate the offending sentences."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kithmark.llm.batches import apply_batch_udf
from kithmark.llm.expressions import with_struct_fields
from kithmark.llm.toxicity.sentences import Sentences

THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.3

_RESULT_SCHEMA = (
    "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model of sentence toxicity: the log-odds are the bias plus the weights of its distinct cues."""

    bias: float
    weights: Mapping[str, float]


def score_toxicity(
    df: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    sentence_threshold: float = SENTENCE_THRESHOLD,
) -> DataFrame:
    """Add ``score``, the probability that any sentence is toxic, and the ``offending`` sentences.

    ``offending`` holds the ``start``, ``end`` and ``score`` of each sentence scoring at least ``sentence_threshold``.
    Null texts and texts without words score 0, and long texts are never truncated. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten. No shuffle is required.
    """
    return with_struct_fields(df, _score_text(df, model, text_col, sentence_threshold))


def drop_toxic(
    df: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return df.filter(
        _score_text(df, model, text_col, SENTENCE_THRESHOLD)["score"] < threshold
    )


def _score_text(
    df: DataFrame, model: ToxicityModel, text_col: str, sentence_threshold: float
) -> Column:
    cues = pa.array(list(model.weights), pa.string())
    weights = np.array(list(model.weights.values()))

    def score_batch(texts: pa.Array) -> pa.Array:
        sentences = Sentences.split(texts)
        sentence_indices, cue_indices = sentences.hits(cues)
        log_odds = model.bias + np.bincount(
            sentence_indices, weights[cue_indices], sentences.bounds[-1]
        )
        # Convert to hazards, -log(1 - p), so that the noisy-OR becomes a sum.
        hazards = np.logaddexp(0, log_odds)
        scores = -np.expm1(-hazards)
        flagged = np.flatnonzero(scores >= sentence_threshold)
        spans = pa.StructArray.from_arrays(
            [*sentences.spans(flagged), scores[flagged]], ["start", "end", "score"]
        )
        offending = pa.ListArray.from_arrays(
            np.searchsorted(flagged, sentences.bounds), spans
        )
        doc_scores = 1 - np.exp(-np.bincount(sentences.texts(), hazards, len(texts)))
        return pa.StructArray.from_arrays(
            [doc_scores, offending], ["score", "offending"]
        )

    return apply_batch_udf(df, text_col, score_batch, _RESULT_SCHEMA)
