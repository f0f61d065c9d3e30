"""Exact word counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    when,
)

from kithmark.functions.text import TOKENIZERS, WHITE_SPACE, fold, words


def tokenize(
    corpus: DataFrame, tokenizer: str = "unicode", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode the text into one ``word`` per row, retaining the ``keep`` columns."""
    return corpus.select(*keep, explode(words("text", tokenizer)).alias("word"))


def word_counts(
    corpus: DataFrame, tokenizer: str = "unicode", by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each word, overall or per group.

    With map-side partial aggregation, even the most frequent word shuffles only one row per task.
    """
    return (
        tokenize(corpus, tokenizer, by)
        .groupBy(*by, "word")
        .agg(count("*").alias("occurrences"))
    )


def count_document_words(documents: DataFrame) -> DataFrame:
    """Compute ``occurrences`` and document frequency (``document_count``) per ``source`` and word.

    Each document's distinct words are appended to its token array so that a single aggregation
    produces both counts. Null sources are replaced with the empty string.
    """
    tokens = documents.select(
        coalesce("source", lit("")).alias("source"), words("text").alias("words")
    )
    is_original_token = col("place") < col("length")
    return (
        tokens.select(
            "source",
            size("words").alias("length"),
            posexplode(concat("words", array_distinct("words"))).alias("place", "word"),
        )
        .groupBy("source", "word")
        .agg(
            count_if(is_original_token).alias("occurrences"),
            count_if(~is_original_token).alias("document_count"),
        )
    )


def normalize_word_counts(counts: DataFrame) -> DataFrame:
    """Merge word counts, ignoring case and surrounding punctuation. ``spellings`` counts the variants."""
    return (
        counts.withColumn("word", fold("word"))
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("spellings"))
        .filter(col("word") != "")
    )


def find_tokenizer_mismatches(corpus: DataFrame) -> DataFrame:
    """Return the words whose counts differ across the three tokenizers, with each tokenizer's count.

    All three split on spaces and agree on non-empty tokens that contain no other whitespace. The
    text is therefore scanned once, and only the remaining distinct tokens are split again.
    """
    token = col("word")
    token_counts = word_counts(corpus, "space")
    count_columns = [f"{tokenizer}_count" for tokenizer in TOKENIZERS]
    is_unambiguous = token.rlike(rf"\A[^{WHITE_SPACE}]++\z")
    tokenizations = array(*(words(token, tokenizer) for tokenizer in TOKENIZERS))
    subtokens = token_counts.select(
        "occurrences",
        is_unambiguous.alias("is_plain"),
        posexplode(
            when(is_unambiguous, array(array(token))).otherwise(tokenizations)
        ).alias("tokenizer", "parts"),
    ).select("occurrences", "is_plain", "tokenizer", explode("parts").alias("word"))
    count_exprs = [
        F.sum(
            when(
                col("is_plain") | (col("tokenizer") == index), col("occurrences")
            ).otherwise(0)
        ).alias(name)
        for index, name in enumerate(count_columns)
    ]
    return (
        subtokens.groupBy("word")
        .agg(*count_exprs)
        .filter(least(*count_columns) != greatest(*count_columns))
    )
