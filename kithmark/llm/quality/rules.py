"""Learn quality rules from labelled documents and apply them to the full corpus."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kithmark.llm.quality.decision_list import (
    Covering,
    DecisionList,
    learn_decision_list,
)
from kithmark.llm.quality.statistics import FEATURES, feature, with_statistics
from kithmark.llm.tables import labelled_sample
from kithmark.plans.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    covering: Covering = Covering(),
) -> DecisionList:
    """Learn rules that reject documents labelled 0, using the statistics of at most ``max_examples`` documents.

    Documents that fail the fixed rules or have a null label are excluded from training. The decision list is empty
    unless both good and bad examples are present.
    """
    sample_df = materialize(
        with_statistics(labelled_sample(documents, labels, label, max_examples)).drop(
            "text"
        )
    )
    training_df = (
        sample_df.filter(~_fails_fixed_rules())
        .orderBy(F.hash("doc_id"), "doc_id")
        .limit(max_examples)
    )
    rows = training_df.select("label", *map(feature, FEATURES)).collect()
    is_good, *feature_values = np.array(rows, float).reshape(-1, 1 + len(FEATURES)).T
    return learn_decision_list(
        dict(zip(FEATURES, feature_values, strict=True)), is_good == 0, covering
    )


def judge_quality(df: DataFrame, rules: DecisionList, text: str = "text") -> DataFrame:
    """Add text statistics, ``base_failed``, the first matching learned ``rule`` (if any), and ``kept``.

    ``base_failed`` flags text with fewer than 50 words (including null or empty text) or with more than half of its
    words in repeated n-grams. ``kept`` is true if neither the fixed rules nor a learned rule rejects the text. Long
    text is never truncated. All rows are preserved, including duplicates, and existing columns with these names are
    overwritten. No shuffle is required.
    """
    evaluated_df = with_statistics(df, text).withColumns(
        {"base_failed": _fails_fixed_rules(), "rule": rules.first_fit(feature)}
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _fails_fixed_rules() -> Column:
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
