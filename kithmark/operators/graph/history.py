"""Build friendship validity intervals from a graph snapshot and a change feed of friend lists."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, expr, lit, max_by, when

from kithmark.functions.ids import unordered_pair
from kithmark.plans.ordering import with_row_number, with_running_total
from kithmark.plans.partitioning import skew_aware_join
from kithmark.plans.scratch import materialize, save

_PAIR_COLUMNS = ["user_a", "user_b"]


def friendship_periods(lists: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per pair and continuous interval in which either user lists the other.

    Intervals are numbered by ``period_no``. ``valid_from`` is null if the interval predates all
    updates. ``valid_to`` is exclusive, and null if the interval is still open.

    An update replaces the user's entire list as of its timestamp. Updates with the same user and
    timestamp are deduplicated by keeping the highest ``update_id``. Changes with the same timestamp
    apply atomically, so moving a friendship from one user's list to the other's does not end it.
    """
    running_counts = with_running_total(
        _entry_deltas(lists, updates), col("change"), ["time"], _PAIR_COLUMNS
    )
    transitions = materialize(
        running_counts.filter("running = 0 OR running = change").select(
            *_PAIR_COLUMNS, "time"
        )
    )
    # Each pair's transitions alternate: odd rows open an interval and even rows close it.
    row_number = col("slot")
    return (
        with_row_number(transitions, ["time"], _PAIR_COLUMNS)
        .groupBy(*_PAIR_COLUMNS, ceil(row_number / 2).cast("int").alias("period_no"))
        .agg(
            F.max(when(row_number % 2 == 1, col("time"))).alias("valid_from"),
            F.max(when(row_number % 2 == 0, col("time"))).alias("valid_to"),
        )
    )


def friendships_at(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return the pairs from :func:`friendship_periods` that were active at the wall-clock time ``as_of``."""
    ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = coalesce("valid_from", ts) <= ts
    has_ended = coalesce(col("valid_to") <= ts, lit(False))
    return periods.filter(has_started & ~has_ended).select(*_PAIR_COLUMNS)


def _entry_deltas(lists: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the net ``change`` in each pair's entry count at each ``time`` (null for the initial snapshot)."""
    grouped_updates = updates.groupBy("user_id", col("updated_at").alias("start"))
    deduped_updates = materialize(
        grouped_updates.agg(max_by("friends", "update_id").alias("friends"))
    )
    numbered_updates = materialize(
        with_row_number(deduped_updates, ["start"], ["user_id"])
    )
    end_times = save(
        numbered_updates.selectExpr("user_id", "slot - 1 AS slot", "start AS stop")
    )
    versions = numbered_updates.unionByName(
        lists.withColumn("slot", lit(0)), allowMissingColumns=True
    )
    return materialize(
        skew_aware_join(versions, end_times, ["user_id", "slot"], "left")
        .withColumn("friend_id", explode("friends"))
        .filter("user_id != friend_id")
        .select(
            *unordered_pair("user_id", "friend_id"),
            expr("stack(2, start, 1, stop, -1) AS (time, change)")
        )
        .filter("change > 0 OR time IS NOT NULL")
        .groupBy(*_PAIR_COLUMNS, "time")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
