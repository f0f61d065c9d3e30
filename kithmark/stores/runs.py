"""Stores for run records and their derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from kithmark.functions.runs import is_finite, succeeded
from kithmark.operators.runs import campaigns
from kithmark.operators.runs.statistics import EXECUTION_TIME_COLUMN
from kithmark.plans.scratch import materialize
from kithmark.sources.stored_table import (
    MicroBatch,
    KeyedTable,
    StoredTable,
    make_sum_merge,
)
from kithmark.sources.tables import SCHEMAS


class RunLedger:
    """An append-only table of run records that deduplicates repeated deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, f"{path}/records", SCHEMAS["run_records"], clustered_by="campaign_id"
        )

    def append(self, records: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append the records whose ``run_id`` is not already stored."""
        records = records.select(*self.table.schema.names).distinct()
        if self.table.version():
            records = materialize(records)
            # Run and campaign IDs increase over time, so the range filter lets the scan skip most row groups.
            min_run_id, max_run_id = records.agg(
                F.min("run_id"), F.max("run_id")
            ).first()
            existing_records = self.table.read().filter(
                col("run_id").between(min_run_id, max_run_id)
            )
            records = records.join(existing_records, "run_id", "left_anti")
        self.table.commit(records, batch)


class CurrentResultStore:
    """Stores the latest attempt and the attempt count for each planned run."""

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = RunLedger(spark, path)
        schema = f"{SCHEMAS['run_records']}, attempts bigint"
        self.table = StoredTable(
            spark, f"{path}/current", schema, campaigns.current_attempts
        )

    def upsert(self, records: DataFrame) -> None:
        """Upsert run records. The operation is idempotent and order-independent."""
        self.ledger.append(records)
        self.table.follow(self.ledger.table, self._attempts)

    def read(self) -> DataFrame:
        """Return the latest attempts, treating unknown outcomes as failures and non-finite times as null."""
        duration = when(
            is_finite(col(EXECUTION_TIME_COLUMN)), col(EXECUTION_TIME_COLUMN)
        )
        return self.table.read().select(
            *campaigns.PLANNED_RUN_KEY,
            "run_id",
            duration.alias(EXECUTION_TIME_COLUMN),
            succeeded().alias("success"),
            "attempts",
        )

    @staticmethod
    def _attempts(records: DataFrame) -> DataFrame:
        return campaigns.current_attempts(records.withColumn("attempts", lit(1)))


class CampaignProgressStore:
    """Stores run counts by outcome and total execution time for each campaign."""

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = RunLedger(spark, path)
        schema = "campaign_id bigint, total bigint, successful bigint, failed bigint, total_seconds double"
        self.table = StoredTable(
            spark, f"{path}/progress", schema, make_sum_merge("campaign_id")
        )

    def add(self, records: DataFrame, batch: MicroBatch | None = None) -> None:
        """Add previously unseen runs to the campaign totals."""
        self.ledger.append(records, batch)
        self.table.follow(self.ledger.table, campaigns.campaign_progress)

    def read(self) -> DataFrame:
        """Return ``total``, ``successful``, ``failed`` and ``total_seconds`` per campaign."""
        return self.table.read()


class FailureAlertStore:
    """Stores an alert for each streak of consecutive failed runs.

    A late-arriving run can extend, split or invalidate a streak, so the campaigns affected by a
    batch are recomputed from their stored runs. Only changed alerts are written.
    """

    def __init__(self, spark: SparkSession, path: str, min_failures: int = 3):
        self.at_least = min_failures
        self.ledger = RunLedger(spark, path)
        schema = "campaign_id bigint, first_run_id bigint, last_run_id bigint, failures bigint"
        self.table = KeyedTable(
            spark, f"{path}/alerts", schema, ["campaign_id", "first_run_id"]
        )

    def add(self, records: DataFrame, batch: MicroBatch | None = None) -> None:
        """Ingest records and recompute alerts for the affected campaigns."""
        self.ledger.append(records, batch)
        runs = self.ledger.table
        for version in runs.versions_after(self.table.version()):
            affected_campaigns = materialize(
                runs.changes(version).select("campaign_id").distinct()
            )
            streaks = campaigns.find_failure_streaks(
                runs.read(version, matching=affected_campaigns), self.at_least
            )
            self.table.replace(affected_campaigns, streaks)

    def read(self) -> DataFrame:
        """Return ``first_run_id``, ``last_run_id`` and ``failures`` for each campaign's failure streaks."""
        return self.table.read()


class DailyStatisticsStore:
    """Stores run counts, failure counts and execution time statistics per day and method."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "run_date date, method string, total bigint, failed bigint, "
            "mean_seconds double, std_seconds double, max_seconds double"
        )
        self.table = KeyedTable(spark, f"{path}/days", schema, ["run_date", "method"])

    def upsert(self, daily_stats: DataFrame, batch: MicroBatch) -> None:
        """Upsert daily statistics by ``run_date`` and ``method``."""
        self.table.upsert(daily_stats, batch)

    def read(self) -> DataFrame:
        """Return the latest statistics for each day and method."""
        return self.table.read()
