"""Profiling, data quality and maintenance queries for the friend lists table."""

from pyspark.sql import DataFrame, SparkSession

from kithmark.functions.ids import join_array_columns
from kithmark.jobs.graph_tables import export_friendship_history
from kithmark.jobs.upkeep import merge_friend_lists
from kithmark.operators.graph import lists, pairs, quality
from kithmark.plans.scratch import new_scratch_path
from kithmark.sources.tables import load_lists, load_table, table_path


def graph_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occurrence counts for every user, including isolated users and those only listed by others."""
    return lists.user_appearances(load_lists(spark, data_dir))


def existing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct friendships and whether each is reciprocal."""
    return lists.existing_pairs(load_lists(spark, data_dir))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mutual friends for every pair that has any, flagging existing friendships."""
    return pairs.mutual_counts(load_lists(spark, data_dir))


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of users who have a mutual friend but are not yet friends."""
    return pairs.candidate_pairs(load_lists(spark, data_dir))


def shard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected pair count and size in bytes of each export shard."""
    return pairs.shard_sizes(pairs.candidate_pairs(load_lists(spark, data_dir)))


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the graph size and the resulting pair-counting workload."""
    return pairs.workload_profile(load_lists(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of list lengths and the share of pairs generated by its tail."""
    return lists.length_distribution(load_lists(spark, data_dir))


def adjacency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations by user and violation type."""
    return quality.audit(load_table(spark, data_dir, "friend_lists"))


def friend_list_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the friend list change feed into the stored graph and return the result."""
    initial_path = table_path(data_dir, "friend_lists")
    updates_path = table_path(data_dir, "friend_list_updates")
    return join_array_columns(
        merge_friend_lists(spark, updates_path, new_scratch_path(spark), initial_path),
        "friends",
    )


def friendship_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each friendship's validity intervals from the stored graph and its change feed."""
    initial_path = table_path(data_dir, "friend_lists")
    updates_path = table_path(data_dir, "friend_list_updates")
    return export_friendship_history(
        spark, initial_path, updates_path, new_scratch_path(spark)
    )
