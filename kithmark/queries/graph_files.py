"""Jobs that read and write graphs and partial results in text formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from kithmark.functions.ids import join_array_columns
from kithmark.jobs import graph_tables, pair_files, recommendations, upkeep
from kithmark.jobs.staged import run_staged
from kithmark.operators.graph.lists import friendship_changes
from kithmark.operators.graph.ranking import merge_scores
from kithmark.plans.scratch import new_scratch_path
from kithmark.sources.graph_formats import parse_adjacency, parse_scored
from kithmark.sources.tables import load_lists, table_path
from kithmark.sources.text_files import read_lines


def friend_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten non-friends by mutual friend count, from adjacency text."""
    result = recommendations.recommend_friends(
        spark, table_path(data_dir, "adjacency_lines"), new_scratch_path(spark)
    )
    return join_array_columns(result, "recommendations")


def friend_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the human-readable report for the ten default users."""
    return recommendations.report_friends(
        spark, table_path(data_dir, "adjacency_lines"), new_scratch_path(spark)
    )


def pair_evidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export existing-friendship markers and the mutual friends that connect each pair."""
    return pair_files.export_pair_evidence(
        spark, table_path(data_dir, "adjacency_lines"), new_scratch_path(spark)
    )


def pair_shard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export mutual friend counts for non-friend pairs to six deterministic shards."""
    return pair_files.export_pair_shards(
        spark, table_path(data_dir, "adjacency_lines"), new_scratch_path(spark)
    )


def candidate_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert pair counts into each user's full ranked list of candidates and their counts."""
    return pair_files.export_candidate_lists(
        spark, table_path(data_dir, "pair_count_lines"), new_scratch_path(spark)
    )


def scored_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial candidate lists into the final top ten for every user in the graph."""
    scored_path = table_path(data_dir, "scored_lines")
    adjacency_path = table_path(data_dir, "adjacency_lines")
    result = recommendations.merge_scored_files(
        spark, scored_path, adjacency_path, new_scratch_path(spark)
    )
    return join_array_columns(result, "recommendations")


def merged_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the human-readable report for the ten default users from partial candidate lists."""
    scored_path = table_path(data_dir, "scored_lines")
    adjacency_path = table_path(data_dir, "adjacency_lines")
    return recommendations.report_merged_files(
        spark, scored_path, adjacency_path, new_scratch_path(spark)
    )


def text_id_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pair counts and partial lists into each user's candidate count and top ten, using string IDs."""
    pairs_path = table_path(data_dir, "pair_count_lines")
    scored_path = table_path(data_dir, "scored_lines")
    merged = pair_files.merge_partial_results(
        spark, pairs_path, scored_path, new_scratch_path(spark), id_type="string"
    )
    return join_array_columns(merged, "recommendations")


def candidate_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every candidate in the partial lists against the stored graph."""
    scored_path = table_path(data_dir, "scored_lines")
    lists_path = table_path(data_dir, "friend_lists")
    return graph_tables.audit_candidates(
        spark, scored_path, lists_path, new_scratch_path(spark)
    )


def staged_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's candidate count and top ten, persisting the intermediate stages."""
    result = run_staged(
        spark, table_path(data_dir, "adjacency_lines"), new_scratch_path(spark)
    )
    return join_array_columns(result, "recommendations")


def adjacency_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each parseable adjacency line as a typed friend list."""
    lists = graph_tables.ingest_adjacency(
        spark, table_path(data_dir, "adjacency_lines"), new_scratch_path(spark)
    )
    lists_with_counts = lists.select(
        "line_id", "user_id", "friends", _friend_count(), "dropped_items"
    )
    return join_array_columns(lists_with_counts, "friends")


def line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by validation status for each of the three text formats."""
    sources = {
        line_format: table_path(data_dir, table)
        for line_format, table in graph_tables.SOURCE_NAMES.items()
    }
    return graph_tables.validate_lines(spark, sources, new_scratch_path(spark))


def latest_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest positive count for each pair and return the stored counts."""
    return upkeep.upsert_pair_counts(
        spark, table_path(data_dir, "pair_count_lines"), new_scratch_path(spark)
    )


def merged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum scores by user and candidate across partial lists. Sums that overflow a bigint become null."""
    scores = merge_scores(
        parse_scored(read_lines(spark, table_path(data_dir, "scored_lines")))
    )
    return scores.withColumn("mutual_count", col("mutual_count").try_cast("bigint"))


def repaired_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the graph into symmetric, deduplicated adjacency lists, one per user."""
    repaired = graph_tables.export_repaired_lists(
        spark, table_path(data_dir, "friend_lists"), new_scratch_path(spark)
    )
    return join_array_columns(
        repaired.select("user_id", "friends", _friend_count(), "added"), "friends"
    )


def graph_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendships added or removed in the text export relative to the stored table."""
    baseline = load_lists(spark, data_dir)
    return friendship_changes(
        baseline,
        parse_adjacency(read_lines(spark, table_path(data_dir, "adjacency_lines"))),
    )


def _friend_count() -> Column:
    return size("friends").cast("bigint").alias("friend_count")
