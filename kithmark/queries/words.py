"""Word count and corpus profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from kithmark.jobs.upkeep import load_corpus, merge_word_totals
from kithmark.jobs.word_counts import count_words, count_words_by_dataset
from kithmark.operators.text import counts, profiles, sketches
from kithmark.plans.partitioning import repartition_small_input
from kithmark.plans.scratch import new_scratch_path
from kithmark.sources.tables import load_table, table_path
from kithmark.sources.text_files import read_corpus


def corpus_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the datasets into a stored corpus and return their sizes."""
    return load_corpus(
        spark, table_path(data_dir, "corpus_lines"), new_scratch_path(spark)
    )


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words split on Unicode whitespace and write the counts as tuples."""
    return count_words(
        spark, table_path(data_dir, "corpus_lines"), new_scratch_path(spark), "tuples"
    )


def word_count_ascii_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words split on ASCII whitespace and write sorted, tab-separated output."""
    return count_words(
        spark, table_path(data_dir, "corpus_lines"), new_scratch_path(spark), "tabs"
    )


def word_count_space_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens split on single spaces, including empty tokens, with the output line number as ``slot``."""
    lines = count_words(
        spark,
        table_path(data_dir, "corpus_lines"),
        new_scratch_path(spark),
        "spaces",
        numbered=True,
    )
    return lines.select("word", "occurrences", "slot", "line")


def dataset_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts per dataset."""
    return count_words_by_dataset(
        spark, table_path(data_dir, "corpus_lines"), new_scratch_path(spark)
    )


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge word counts from all datasets in two batches and return the stored totals."""
    return merge_word_totals(
        spark, table_path(data_dir, "corpus_lines"), new_scratch_path(spark), batches=2
    )


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts per source from the documents table."""
    return counts.count_document_words(
        repartition_small_input(load_table(spark, data_dir, "documents"))
    )


def tokenizer_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose counts differ across the three tokenizers."""
    return counts.find_tokenizer_mismatches(_load_corpus(spark, data_dir))


def folded_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, ignoring case and surrounding punctuation."""
    return counts.normalize_word_counts(
        counts.word_counts(_load_corpus(spark, data_dir))
    )


def top_words_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per dataset, with their share of the dataset and of the corpus."""
    return profiles.get_top_words(_load_corpus(spark, data_dir))


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line, word and vocabulary counts per dataset."""
    return profiles.profile_corpus(_load_corpus(spark, data_dir))


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute their cumulative share of the corpus."""
    return profiles.rank_by_frequency(counts.word_counts(_load_corpus(spark, data_dir)))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words in each dataset and in the whole corpus."""
    return sketches.estimate_vocabulary_sizes(_load_corpus(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the corpus without counting the full vocabulary."""
    return sketches.estimate_frequent_words(_load_corpus(spark, data_dir))


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, table_path(data_dir, "corpus_lines"))
