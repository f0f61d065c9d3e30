"""Streaming jobs that update friend lists, mutual-friend counts and recommendations as the graph changes."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithmark.operators.graph.ranking import DEFAULT_LENGTH
from kithmark.sources.graph_formats import parse_adjacency
from kithmark.sources.tables import are_tables, read_table
from kithmark.stores.graph import FriendListStore, RecommendationStore
from kithmark.stores.pairs import MutualCountStore
from kithmark.streaming.feeds import Pace, start, read_table_stream, read_text_stream


def stream_friend_lists(
    spark: SparkSession, feed: str, store: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain each user's latest friend list from a stream of updates."""
    updates = read_table_stream(spark, feed, "friend_list_updates", pace)
    return start(updates, store, FriendListStore(spark, store).apply, pace)


def stream_mutual_counts(
    spark: SparkSession, feed: str, store: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Update mutual-friend counts for non-friend pairs as adjacency lines arrive."""
    if are_tables(spark, feed):
        lines = read_table_stream(spark, feed, "adjacency_lines", pace).select("line")
    else:
        lines = read_text_stream(spark, feed, pace).toDF("line")
    friend_lists = parse_adjacency(lines).select("user_id", "friends")
    return start(friend_lists, store, MutualCountStore(spark, store).add, pace)


def stream_recommendations(
    spark: SparkSession,
    feed: str,
    store: str,
    initial: str,
    pace: Pace = Pace(),
    k: int = DEFAULT_LENGTH,
) -> StreamingQuery:
    """Initialize recommendations from a snapshot of friend lists, then apply a stream of updates."""
    recommendation_store = RecommendationStore(spark, store, k)
    recommendation_store.initialize(read_table(spark, initial, "friend_lists"))
    updates = read_table_stream(spark, feed, "friend_list_updates", pace)
    return start(updates, store, recommendation_store.apply, pace)
