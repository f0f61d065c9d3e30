"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from kithmark.functions.ids import join_array_columns
from kithmark.plans.scratch import new_scratch_path
from kithmark.sources.tables import table_path
from kithmark.stores.graph import FriendListStore, RecommendationStore
from kithmark.stores.pairs import MutualCountStore
from kithmark.stores.runs import (
    CampaignProgressStore,
    DailyStatisticsStore,
    FailureAlertStore,
)
from kithmark.stores.words import RunningWordCounts
from kithmark.streaming import graph, runs, words


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count for each word."""
    store_path = new_scratch_path(spark)
    words.stream_word_counts(
        spark, table_path(data_dir, "corpus_lines"), store_path
    ).awaitTermination()
    return RunningWordCounts(spark, store_path).read()


def stream_mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mutual friend counts for user pairs that are not already friends."""
    store_path = new_scratch_path(spark)
    graph.stream_mutual_counts(
        spark, table_path(data_dir, "adjacency_lines"), store_path
    ).awaitTermination()
    return MutualCountStore(spark, store_path).read()


def stream_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest friend list for each user, excluding deleted lists."""
    store_path = new_scratch_path(spark)
    graph.stream_friend_lists(
        spark, table_path(data_dir, "friend_list_updates"), store_path
    ).awaitTermination()
    return join_array_columns(
        FriendListStore(spark, store_path)
        .read()
        .select("user_id", "update_id", "friends"),
        "friends",
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recommendations per user after applying all graph updates."""
    store_path = new_scratch_path(spark)
    initial_path = table_path(data_dir, "friend_lists")
    updates_path = table_path(data_dir, "friend_list_updates")
    graph.stream_recommendations(
        spark, updates_path, store_path, initial_path
    ).awaitTermination()
    return join_array_columns(
        RecommendationStore(spark, store_path).read(), "recommendations"
    )


def stream_campaign_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's run counts by outcome and total run time."""
    store_path = new_scratch_path(spark)
    runs.stream_campaign_progress(
        spark, table_path(data_dir, "run_logs"), store_path
    ).awaitTermination()
    return CampaignProgressStore(spark, store_path).read()


def stream_daily_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timing statistics and failure counts by day and method."""
    store_path = new_scratch_path(spark)
    runs.stream_daily_statistics(
        spark, table_path(data_dir, "run_records"), store_path
    ).awaitTermination()
    return DailyStatisticsStore(spark, store_path).read()


def stream_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more consecutive failed runs within a campaign."""
    store_path = new_scratch_path(spark)
    runs.stream_failure_alerts(
        spark, table_path(data_dir, "run_records"), store_path
    ).awaitTermination()
    return FailureAlertStore(spark, store_path).read()
