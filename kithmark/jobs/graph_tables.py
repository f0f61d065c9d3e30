"""Jobs that validate graph files, ingest them into tables, and derive files and tables from a stored graph."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from kithmark.operators.graph.claims import audit_claims
from kithmark.operators.graph.history import friendship_periods
from kithmark.operators.graph.lists import clean_lists
from kithmark.operators.graph.quality import repair
from kithmark.operators.graph.ranking import merge_scores
from kithmark.plans.scratch import materialize
from kithmark.sources import filesystem, graph_formats
from kithmark.sources.filesystem import Paths
from kithmark.sources.outputs import write_table
from kithmark.sources.tables import read_table
from kithmark.sources.text_files import read_lines, read_numbered_lines, write_lines

logger = logging.getLogger(__name__)

# Maps each line format to its source_table value in validation reports.
SOURCE_NAMES = {
    "adjacency": "adjacency_lines",
    "pair_counts": "pair_count_lines",
    "scored": "scored_lines",
}


def ingest_adjacency(spark: SparkSession, source: Paths, output: str) -> DataFrame:
    """Write the typed table ``friend_lists.parquet``, and skipped lines to ``quarantine.parquet``."""
    filesystem.check_job_paths(spark, source, output)
    lines_df = read_numbered_lines(spark, source)
    lists_df = graph_formats.parse_adjacency(lines_df).select(
        "line_id", "user_id", "friends", "dropped_items"
    )
    write_table(
        graph_formats.get_rejected_adjacency_lines(lines_df),
        f"{output}/quarantine.parquet",
    )
    return write_table(lists_df, f"{output}/friend_lists.parquet")


def validate_lines(
    spark: SparkSession, sources: Mapping[str, Paths], output: str
) -> DataFrame:
    """Write each invalid line with its validation status and return line counts by source and ``status``.

    ``sources`` maps line formats to their files. Lines are validated in a single pass, after which
    the raw text is retained only for invalid lines.
    """
    if not sources:
        raise ValueError("there is nothing to validate")
    is_invalid = ~col("status").isin(*graph_formats.VALID_STATUSES)
    classified_dfs = []
    for line_format, paths in sources.items():
        filesystem.check_job_paths(spark, paths, output)
        lines_df = graph_formats.classify_lines(
            read_numbered_lines(spark, paths), line_format
        )
        error_cols = (
            when(is_invalid, col(name)).alias(name) for name in ("file_name", "line")
        )
        source = lit(SOURCE_NAMES[line_format]).alias("source_table")
        classified_dfs.append(lines_df.select(source, "line_id", "status", *error_cols))
    validation_df = materialize(reduce(DataFrame.union, classified_dfs))
    write_table(validation_df.filter(is_invalid), output)
    return validation_df.groupBy("source_table", "status").agg(
        F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )


def export_repaired_lists(spark: SparkSession, lists: Paths, output: str) -> DataFrame:
    """Export a friend list table as valid, symmetric adjacency text with one line per user."""
    filesystem.check_job_paths(spark, lists, output)
    repaired_df = materialize(
        repair(clean_lists(read_table(spark, lists, "friend_lists")))
    )
    write_lines(repaired_df, graph_formats.format_list_line("friends"), output)
    return repaired_df


def audit_candidates(
    spark: SparkSession, scored: Paths, lists: str, output: str, id_type: str = "bigint"
) -> DataFrame:
    """Audit scored files against a friend list table, write the failing rows and log counts by status."""
    filesystem.check_job_paths(spark, [*filesystem.as_list(scored), lists], output)
    scores_df = merge_scores(
        graph_formats.parse_scored(read_lines(spark, scored), id_type)
    )
    graph_df = clean_lists(read_table(spark, lists, "friend_lists"))
    typed_graph_df = graph_df.select(
        col("user_id").cast(id_type), col("friends").cast(f"array<{id_type}>")
    )
    audit_df = materialize(audit_claims(scores_df, typed_graph_df))
    write_table(audit_df.filter("status != 'ok'"), output)
    for status, count in sorted(audit_df.groupBy("status").count().collect()):
        logger.info("%s: %d", status, count)
    return audit_df


def export_friendship_history(
    spark: SparkSession, lists: str, updates: str, output: str
) -> DataFrame:
    """Write the validity intervals of each friendship, derived from a friend list table and its updates."""
    filesystem.check_job_paths(spark, [lists, updates], output)
    lists_df = read_table(spark, lists, "friend_lists")
    updates_df = read_table(spark, updates, "friend_list_updates")
    return write_table(friendship_periods(lists_df, updates_df), output)
