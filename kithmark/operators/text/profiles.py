"""Corpus and vocabulary profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    octet_length,
)

from kithmark.functions.runs import BYTES_PER_MIB
from kithmark.functions.text import is_blank
from kithmark.operators.text.counts import word_counts
from kithmark.plans.ordering import with_running_total, top_k_per_group
from kithmark.plans.scratch import materialize


def compute_dataset_sizes(corpus: DataFrame) -> DataFrame:
    """Compute each dataset's ``line_count`` and size as a UTF-8 file. Null text counts as an empty line."""
    line_bytes = coalesce(octet_length("text"), lit(0)) + 1
    return (
        corpus.groupBy("dataset")
        .agg(count("*").alias("line_count"), F.sum(line_bytes).alias("size_bytes"))
        .withColumn("size_mib", col("size_bytes") / BYTES_PER_MIB)
    )


def profile_corpus(corpus: DataFrame) -> DataFrame:
    """Compute line, blank line, word and vocabulary counts for each dataset.

    ``single_words`` occur once in the dataset, and ``exclusive_words`` occur in no other dataset.
    """
    counts = materialize(word_counts(corpus, by=["dataset"]))
    line_stats = corpus.groupBy("dataset").agg(
        count("*").alias("line_count"), count_if(is_blank("text")).alias("blank_lines")
    )
    vocabulary_stats = counts.groupBy("dataset").agg(
        F.sum("occurrences").alias("total_words"),
        count("*").alias("distinct_words"),
        count_if(col("occurrences") == 1).alias("single_words"),
    )
    exclusive_counts = (
        counts.groupBy("word")
        .agg(count("*").alias("datasets"), F.min("dataset").alias("dataset"))
        .filter(col("datasets") == 1)
        .groupBy("dataset")
        .agg(count("*").alias("exclusive_words"))
    )
    return (
        line_stats.join(vocabulary_stats, "dataset", "left")
        .join(exclusive_counts, "dataset", "left")
        .fillna(0)
    )


def get_top_words(corpus: DataFrame, k: int = 10) -> DataFrame:
    """Return each dataset's ``k`` most frequent words, with their relative frequency in the dataset and corpus."""
    counts = materialize(word_counts(corpus, by=["dataset"]))
    top_words = materialize(
        top_k_per_group(counts, ["dataset"], [desc("occurrences"), "word"], k)
    )
    total = F.sum("occurrences")
    dataset_totals = counts.groupBy("dataset").agg(total.alias("dataset_total"))
    top_word_counts = counts.join(
        top_words.select("word").distinct(), "word", "left_semi"
    )
    word_totals = top_word_counts.groupBy("word").agg(total.alias("word_total"))
    return (
        top_words.join(dataset_totals, "dataset")
        .join(word_totals, "word")
        .select(
            "dataset",
            "slot",
            "word",
            "occurrences",
            (col("occurrences") / col("dataset_total")).alias("dataset_share"),
            (col("word_total") / counts.agg(total).scalar()).alias("corpus_share"),
        )
    )


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Return each word's frequency rank (``slot``) and the cumulative share of occurrences (``covered_share``)."""
    ranked = with_running_total(
        counts, col("occurrences"), [desc("occurrences"), "word"]
    )
    return ranked.select(
        "word",
        "occurrences",
        col("place").alias("slot"),
        (col("running") / col("group_total")).alias("covered_share"),
    )
