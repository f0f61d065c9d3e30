"""Apply a change feed of friend list upserts and deletes.

An update contains a user's full new list, or null to delete it. The latest update by ``updated_at``,
then ``update_id``, takes precedence, so late and duplicate updates are safe to apply.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from kithmark.plans.ordering import top_k_per_group


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each user, including deletes."""
    newest_first = [desc("updated_at"), desc("update_id")]
    return top_k_per_group(updates, ["user_id"], newest_first, 1).drop("slot")


def as_initial_rows(lists: DataFrame) -> DataFrame:
    """Convert friend lists to the update schema, as initial rows that any update supersedes."""
    return lists.select(
        lit(None).cast("bigint").alias("update_id"),
        "user_id",
        "friends",
        lit(None).cast("timestamp_ntz").alias("updated_at"),
    )


def merge_updates(rows: DataFrame) -> DataFrame:
    """Keep the latest update for each user, or their initial rows if they have no updates.

    Deletes are retained as tombstones, so an older update that arrives late cannot restore the list.
    """
    updates = rows.filter(col("update_id").isNotNull())
    unchanged = rows.filter(col("update_id").isNull()).join(
        updates.select("user_id"), "user_id", "left_anti"
    )
    return latest_updates(updates).unionByName(unchanged)


def without_deleted(rows: DataFrame) -> DataFrame:
    """Drop tombstones from the output of :func:`merge_updates`."""
    return rows.filter(col("update_id").isNull() | col("friends").isNotNull())
