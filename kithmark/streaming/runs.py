"""Streaming jobs that update campaign progress, daily statistics and failure alerts as runs arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithmark.operators.runs.campaigns import compute_daily_statistics
from kithmark.operators.runs.logs import RECORD_ID_COLUMNS, parse_run_logs
from kithmark.plans.scratch import materialize
from kithmark.sources.stored_table import MicroBatch
from kithmark.stores.runs import (
    CampaignProgressStore,
    DailyStatisticsStore,
    FailureAlertStore,
)
from kithmark.streaming.feeds import Pace, start, read_table_stream


def stream_campaign_progress(
    spark: SparkSession, feed: str, store: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Parse incoming run logs into records and update each campaign's progress."""
    progress_store = CampaignProgressStore(spark, store)

    def commit_batch(logs: DataFrame, batch: MicroBatch) -> None:
        progress_store.add(
            parse_run_logs(
                logs, keep=[*RECORD_ID_COLUMNS, "campaign_id", "finished_at"]
            ),
            batch,
        )

    return start(
        read_table_stream(spark, feed, "run_logs", pace), store, commit_batch, pace
    )


def stream_daily_statistics(
    spark: SparkSession, feed: str, store: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Update timing and failure statistics per day and method as run records arrive.

    Spark's state store holds only one row per day and method, so all past days can be retained for late data.
    """
    statistics_store = DailyStatisticsStore(spark, store)

    def commit_batch(daily_statistics: DataFrame, batch: MicroBatch) -> None:
        # A replayed batch must be materialized to advance the aggregation state, even if the upsert is skipped.
        statistics_store.upsert(materialize(daily_statistics), batch)

    return start(
        compute_daily_statistics(read_table_stream(spark, feed, "run_records", pace)),
        store,
        commit_batch,
        pace,
    )


def stream_failure_alerts(
    spark: SparkSession, feed: str, store: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain an alert for each streak of consecutive failed runs as run records arrive."""
    records = read_table_stream(spark, feed, "run_records", pace)
    return start(records, store, FailureAlertStore(spark, store).add, pace)
