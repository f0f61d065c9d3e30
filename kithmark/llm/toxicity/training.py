"""Train a sentence-level toxicity model from document-level labels."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, log, pmod, size, when

from kithmark.llm.batches import map_batches, apply_batch_udf
from kithmark.llm.expressions import with_struct_fields
from kithmark.llm.tables import labelled_sample
from kithmark.llm.toxicity.scoring import ToxicityModel
from kithmark.llm.toxicity.sentences import Sentences
from kithmark.llm.words import runs
from kithmark.plans.scratch import save

# At this bias, a document of 10,000 sentences with no cues still scores below 0.06.
_MIN_BIAS = -12.0


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. The first three limit memory usage during fitting, regardless of corpus size."""

    max_examples: int = 20_000
    """Maximum number of labelled documents to train on."""
    max_cues: int = 4_096
    """Maximum number of cues to fit weights for."""
    max_hits: int = 4_000_000
    """Limit on occurrences of the selected cues. The examples are downsampled if they exceed it."""
    min_odds_ratio: float = 4.0
    """Minimum odds ratio of a cue occurring in toxic versus clean documents."""
    penalty: float = 1.0
    """L1 regularisation strength, divided by each cue's evidence. Prunes cues that co-occur with stronger ones."""
    steps: int = 400
    step_size: float = 0.2


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: Training = Training(),
) -> ToxicityModel:
    """Fit the model on a bounded sample of labelled documents, using only their text as input.

    Spark counts all cues in the sample, selects the most informative and reduces each document to their occurrences.
    Null labels and texts without words are ignored. With no toxic examples, the model classifies nothing as toxic.
    """
    examples = save(
        labelled_sample(documents, labels, label_col, training.max_examples),
        toxic=count_if("label"),
    )
    n_toxic = examples.measures["toxic"]
    if not n_toxic:
        return ToxicityModel(_MIN_BIAS, {})
    cues = _select_cues(examples.rows, n_toxic, examples.count - n_toxic, training)
    penalties = training.penalty / np.array(list(cues.values()))
    bags = save(_as_bags(examples.rows, list(cues)), hits=F.sum(size("cues")))
    sample_fraction = min(1.0, training.max_hits / (bags.measures["hits"] or 1))
    sampled_bags = bags.rows.filter(
        pmod(F.hash("doc_id"), lit(2**30)) < sample_fraction * 2**30
    )
    bias, weights = _fit(
        sampled_bags.orderBy("doc_id").limit(training.max_examples).toArrow(),
        penalties,
        training,
    )
    examples.discard()
    bags.discard()
    return ToxicityModel(
        bias,
        {
            cue: weight
            for cue, weight in zip(cues, weights.tolist(), strict=True)
            if weight > 0
        },
    )


def _select_cues(
    examples: DataFrame, n_toxic: int, n_clean: int, training: Training
) -> dict[str, float]:
    """Select the top cues by evidence (log-likelihood ratio against chance) found in at least two toxic documents."""

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = Sentences.split(batch["text"])
            cues = sentences.all_cues()
            cue_indices = sentences.cue_places(cues)
            words = sentences.words
            counts = np.zeros((2, len(cues) + 1), np.int64)
            for label, (start, end) in zip(
                batch["label"].to_pylist(), pairwise(words.bounds()), strict=True
            ):
                # Duplicate indices are incremented only once, and -1 (no cue) maps to the extra last column.
                counts[int(label), cue_indices[:, words.codes[start:end]]] += 1
            yield pa.record_batch([cues, *counts[:, :-1]], ["cue", "clean", "toxic"])

    def llr_term(observed: Column, n_docs: int) -> Column:
        expected = (col("toxic") + col("clean")) * n_docs / (n_toxic + n_clean)
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    def smoothed_odds(observed: Column, n_docs: int) -> Column:
        return (observed + 0.5) / (n_docs - observed + 0.5)

    counts = map_batches(
        examples.select("text", "label"),
        count_cues,
        "cue string, clean bigint, toxic bigint",
    )
    candidates = (
        counts.groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic >= 2")
        .filter(
            smoothed_odds(col("toxic"), n_toxic)
            >= training.min_odds_ratio * smoothed_odds(col("clean"), n_clean)
        )
        .select(
            "cue",
            (llr_term(col("toxic"), n_toxic) + llr_term(col("clean"), n_clean)).alias(
                "evidence"
            ),
        )
        .filter("evidence > 0")
    )
    return dict(
        candidates.orderBy(desc("evidence"), "cue").limit(training.max_cues).collect()
    )


def _as_bags(examples: DataFrame, cues: list[str]) -> DataFrame:
    """Encode each example as its sentence count and its cue hits, in parallel ``sentences`` and ``cues`` arrays."""
    cue_array = pa.array(cues, pa.string())

    def extract_hits(texts: pa.Array) -> pa.Array:
        sentences = Sentences.split(texts)
        hits = sentences.hits(cue_array)
        hit_lists = (
            pa.ListArray.from_arrays(
                np.searchsorted(hits[0], sentences.bounds), indices
            )
            for indices in hits
        )
        return pa.StructArray.from_arrays(
            [np.diff(sentences.bounds), *hit_lists], ["length", "sentences", "cues"]
        )

    bag = apply_batch_udf(
        examples,
        "text",
        extract_hits,
        "length bigint, sentences array<bigint>, cues array<bigint>",
    )
    return with_struct_fields(examples, bag).drop("text").filter("length > 0")


def _fit(
    bags: pa.Table, penalties: np.ndarray, training: Training
) -> tuple[float, np.ndarray]:
    """Fit the bias and non-negative weights by maximising the penalised noisy-OR likelihood with projected Adam."""
    labels = bags["label"].to_numpy()
    n_cues = len(penalties)
    hit_to_bag = np.repeat(
        np.arange(len(labels)), pc.list_value_length(bags["cues"]).to_numpy()
    )
    hit_to_cue = pc.list_flatten(bags["cues"]).to_numpy()
    run_starts, run_lengths = runs(
        hit_to_bag << 32 | pc.list_flatten(bags["sentences"]).to_numpy()
    )
    hit_to_sentence = np.repeat(np.arange(len(run_starts)), run_lengths)
    sentence_to_bag = hit_to_bag[run_starts]
    n_without_cues = bags["length"].to_numpy() - np.bincount(
        sentence_to_bag, minlength=len(labels)
    )

    def compute_gradient(bias: float, weights: np.ndarray) -> np.ndarray:
        sentence_hazards = np.logaddexp(
            0, bias + np.bincount(hit_to_sentence, weights[hit_to_cue])
        )
        base_hazard = np.logaddexp(0, bias)
        bag_hazards = (
            np.bincount(sentence_to_bag, sentence_hazards, len(labels))
            + n_without_cues * base_hazard
        )
        hazard_grad = np.where(
            labels, np.exp(-bag_hazards) / np.expm1(-bag_hazards), 1.0
        )
        logit_grad = hazard_grad[sentence_to_bag] * -np.expm1(-sentence_hazards)
        bias_grad = logit_grad.sum() + (hazard_grad * n_without_cues).sum() * -np.expm1(
            -base_hazard
        )
        return np.append(
            bias_grad,
            np.bincount(hit_to_cue, logit_grad[hit_to_sentence], n_cues) + penalties,
        )

    lower_bounds = np.append(_MIN_BIAS, np.zeros(n_cues))
    params = np.append(_MIN_BIAS / 2, np.zeros(n_cues))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, training.steps + 1):
        grad = compute_gradient(params[0], params[1:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        step_size = (
            training.step_size
            * min(1.0, 4 * (1 - step / training.steps))
            / np.sqrt(1 - 0.9**step)
        )
        params = np.maximum(
            params - step_size * first_moment / (np.sqrt(second_moment) + 1e-8),
            lower_bounds,
        )
    return float(params[0]), params[1:]
