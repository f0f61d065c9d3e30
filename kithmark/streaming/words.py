"""Streaming word count."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithmark.sources.tables import are_tables
from kithmark.stores.words import RunningWordCounts
from kithmark.streaming.feeds import Pace, start, read_table_stream, read_text_stream


def stream_word_counts(
    spark: SparkSession, feed: str, store: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Update running word counts as text files arrive.

    Counts are persisted only in the store, so executors hold no per-word streaming state.
    """
    if are_tables(spark, feed):
        corpus = read_table_stream(spark, feed, "corpus_lines", pace).select("text")
    else:
        corpus = read_text_stream(spark, feed, pace).toDF("text")
    return start(corpus, store, RunningWordCounts(spark, store).add, pace)
