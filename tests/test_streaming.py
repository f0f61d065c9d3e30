"""Tests for streaming queries with out-of-order input, restarts and micro-batch replay."""

import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from kithmark.functions.ids import join_array_columns
from kithmark.jobs import upkeep
from kithmark.queries import streams_sql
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
from kithmark.streaming.feeds import Pace
from tests.support import brute_force
from tests.support.comparing import assert_matches_sql, assert_same_rows
from tests.support.odd_tables import EDGE_CASE_TABLES
from tests.support.tables import write_rows, write_text

STREAMING_CASES = {
    "word counts": (
        "corpus_lines",
        words.stream_word_counts,
        RunningWordCounts,
        streams_sql.WORD_COUNTS,
    ),
    "mutual counts": (
        "adjacency_lines",
        graph.stream_mutual_counts,
        MutualCountStore,
        streams_sql.CANDIDATE_PAIRS,
    ),
    "progress": (
        "run_logs",
        runs.stream_campaign_progress,
        CampaignProgressStore,
        streams_sql.CAMPAIGN_PROGRESS,
    ),
    "daily": (
        "run_records",
        runs.stream_daily_statistics,
        DailyStatisticsStore,
        streams_sql.DAILY_STATISTICS,
    ),
    "alerts": (
        "run_records",
        runs.stream_failure_alerts,
        FailureAlertStore,
        streams_sql.FAILURE_STREAKS,
    ),
}


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path, store):
    """Return a function that streams a table's edge-case rows in three micro-batches, replaying the second."""

    def run_stream(table: str, start_stream, **options) -> None:
        rows = random.Random(4).sample(
            EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table])
        )
        source_dir = tmp_path / "feed.parquet"
        for batch_id in range(3):
            write_rows(source_dir / f"{batch_id}.parquet", table, rows[batch_id::3])
            if batch_id > 0:
                start_stream(
                    spark,
                    str(source_dir),
                    store,
                    pace=Pace(files_per_batch=1),
                    **options,
                ).awaitTermination()
            if batch_id == 1:
                # Delete the commit log entry so that Spark treats the batch as incomplete and replays it on restart.
                for filename in ("1", ".1.crc"):
                    Path(store, "checkpoint", "commits", filename).unlink()

    return run_stream


@pytest.mark.parametrize("name", STREAMING_CASES)
def test_results_are_independent_of_batching_order_and_restarts(
    spark, deliver, odd_dir, store, name
):
    table, start_stream, store_type, expected_sql = STREAMING_CASES[name]
    deliver(table, start_stream)
    assert_matches_sql(store_type(spark, store).read(), expected_sql, odd_dir)


def test_late_update_does_not_restore_deleted_friend_list(
    spark, deliver, odd_dir, store
):
    deliver("friend_list_updates", graph.stream_friend_lists)
    friend_lists_df = (
        FriendListStore(spark, store).read().select("user_id", "update_id", "friends")
    )
    assert_matches_sql(
        join_array_columns(friend_lists_df, "friends"),
        streams_sql.LATEST_LISTS,
        odd_dir,
    )


def test_recommendations_reflect_streamed_updates(spark, deliver, odd_dir, store):
    deliver(
        "friend_list_updates",
        graph.stream_recommendations,
        initial=table_path(odd_dir, "friend_lists"),
    )
    recommendations_df = join_array_columns(
        RecommendationStore(spark, store).read(), "recommendations"
    )
    assert_matches_sql(recommendations_df, streams_sql.UPDATED_RECOMMENDATIONS, odd_dir)


@pytest.mark.parametrize("steps", ["batch stream", "stream batch stream"])
@pytest.mark.parametrize("kind", ["friend-lists", "recommendations"])
def test_store_supports_alternating_batch_and_streaming_writes(
    spark, tmp_path, store, kind, steps
):
    initial_path = write_rows(tmp_path / "lists.parquet", "friend_lists", [])
    source_dir = tmp_path / "feed"
    rows = [
        (n, n, [10 + n, 20 + n], datetime(2025, 3, 3))
        for n in range(len(steps.split()))
    ]
    for step, row in zip(steps.split(), rows, strict=True):
        if step == "batch":
            job = (
                upkeep.merge_friend_lists
                if kind == "friend-lists"
                else upkeep.refresh_recommendations
            )
            job(
                spark,
                write_rows(tmp_path / "batch.parquet", "friend_list_updates", [row]),
                store,
                initial_path,
            )
            continue
        write_rows(source_dir / f"{row[0]}.parquet", "friend_list_updates", [row])
        if kind == "friend-lists":
            graph.stream_friend_lists(spark, str(source_dir), store).awaitTermination()
        else:
            graph.stream_recommendations(
                spark, str(source_dir), store, initial_path
            ).awaitTermination()
    friend_lists = [row[1:3] for row in rows]
    expected = (
        friend_lists
        if kind == "friend-lists"
        else brute_force.compute_recommendations(friend_lists)
    )
    assert_same_rows(
        upkeep.STORES[kind](spark, store).read().drop("update_id"), expected
    )


def test_candidate_pair_is_permanently_removed_once_users_are_friends(
    spark, tmp_path, store
):
    for batch_id, (text, expected) in enumerate(
        [("1\t2,3\n", [(2, 3, 1)]), ("3\t2\n", []), ("4\t2,3\n", [])]
    ):
        write_text(tmp_path / "feed" / f"{batch_id}.txt", text)
        graph.stream_mutual_counts(
            spark, str(tmp_path / "feed"), store
        ).awaitTermination()
        assert_same_rows(MutualCountStore(spark, store).read(), expected)


def test_late_arriving_success_splits_failure_streak(spark, tmp_path, store):
    def make_run_record(hour: int, success: bool) -> tuple:
        return hour, 1, "d", "m", 1, 1.0, success, datetime(2025, 3, 3, hour)

    failures = [make_run_record(hour, False) for hour in (1, 2, 4, 5, 6)]
    for batch_id, (rows, expected) in enumerate(
        [(failures, (1, 1, 6, 5)), ([make_run_record(3, True)], (1, 4, 6, 3))]
    ):
        write_rows(tmp_path / "feed" / f"{batch_id}.parquet", "run_records", rows)
        runs.stream_failure_alerts(
            spark, str(tmp_path / "feed"), store
        ).awaitTermination()
        assert_same_rows(FailureAlertStore(spark, store).read(), [expected])


def test_running_stream_ingests_new_text_files(spark, tmp_path, store):
    write_text(tmp_path / "feed" / "a.txt", "a b a\n")
    query = words.stream_word_counts(
        spark, str(tmp_path / "feed"), store, Pace(interval_seconds=0.1)
    )
    try:
        query.processAllAvailable()
        Path(write_text(tmp_path / "b.txt", "b c\n")).rename(
            tmp_path / "feed" / "b.txt"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(RunningWordCounts(spark, store).read(), Counter("ababc").items())
