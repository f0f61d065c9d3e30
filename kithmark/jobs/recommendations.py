"""Jobs that generate recommendation files from adjacency or scored files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithmark.functions.ids import id_sort_key
from kithmark.functions.text import is_blank
from kithmark.operators.graph import ranking, reports
from kithmark.operators.graph.lists import all_users, mentioned_ids
from kithmark.operators.graph.ranking import DEFAULT_LENGTH
from kithmark.operators.graph.recommend import recommend
from kithmark.operators.graph.reports import REPORT_USERS
from kithmark.plans.scratch import materialize
from kithmark.sources import filesystem
from kithmark.sources.filesystem import Paths
from kithmark.sources.graph_formats import (
    format_list_line,
    parse_adjacency,
    parse_scored,
)
from kithmark.sources.tables import is_table
from kithmark.sources.text_files import read_lines, write_lines


def parse_lists(
    spark: SparkSession,
    paths: Paths,
    id_type: str = "bigint",
    for_pair_files: bool = False,
) -> DataFrame:
    """Parse adjacency files into friend lists.

    Raises ``ValueError`` if text files have content but no valid list, which suggests the wrong input.
    With ``for_pair_files``, also raises for string ids that cannot round-trip through pair files.
    """
    lines_df = read_lines(spark, paths)
    lists_df = parse_adjacency(lines_df, id_type).select("user_id", "friends")
    has_text_files = not all(
        is_table(spark, path) for path in filesystem.as_list(paths)
    )
    if (
        has_text_files
        and lists_df.isEmpty()
        and not lines_df.filter(~is_blank("line")).isEmpty()
    ):
        raise ValueError(f"no line of {paths} starts with an id of type {id_type}")
    if for_pair_files and id_type == "string":
        if (
            invalid_row := mentioned_ids(lists_df)
            .filter(col("user_id").rlike(r"[,:]|\A-1\z"))
            .first()
        ):
            raise ValueError(
                f"the id {invalid_row.user_id!r} cannot be written to pair files"
            )
    return lists_df


def recommend_friends(
    spark: SparkSession,
    source: Paths,
    output: str,
    k: int = DEFAULT_LENGTH,
    id_type: str = "bigint",
) -> DataFrame:
    """Write ``user<TAB>recommendations`` for every user in the graph, sorted by id."""
    filesystem.check_job_paths(spark, source, output)
    return write_recommendations(
        recommend(materialize(parse_lists(spark, source, id_type)), k), output
    )


def report_friends(
    spark: SparkSession,
    source: Paths,
    output: str,
    users: Sequence[int | str] = REPORT_USERS,
    k: int = DEFAULT_LENGTH,
    id_type: str = "bigint",
) -> DataFrame:
    """Write a single human-readable recommendation report for the selected users, in the order given.

    Results reflect the full graph, but only the friend lists that mention these users are expanded.
    """
    filesystem.check_job_paths(spark, source, output)
    lists_df = materialize(parse_lists(spark, source, id_type))
    report_users_df = reports.build_report_users(lists_df, users)
    return write_report(
        report_users_df,
        recommend(lists_df, k, report_users_df.select("user_id").distinct()),
        output,
    )


def merge_scored_files(
    spark: SparkSession,
    scored: Paths,
    adjacency: Paths,
    output: str,
    k: int = DEFAULT_LENGTH,
    id_type: str = "bigint",
) -> DataFrame:
    """Sum the scores in partial candidate files and write the top-k candidates for every user in the graph."""
    filesystem.check_job_paths(spark, scored, output)
    filesystem.check_job_paths(spark, adjacency, output)
    lines_df = read_lines(spark, scored)
    if not lines_df.inputFiles():
        raise FileNotFoundError(f"there is no scored file in {scored}")
    top_k_df = ranking.rank_candidates(
        ranking.merge_scores(parse_scored(lines_df, id_type)), k
    )
    users = all_users(parse_lists(spark, adjacency, id_type))
    return write_recommendations(
        ranking.fill_missing_users(users, ranking.collect_ranked(top_k_df)), output
    )


def report_merged_files(
    spark: SparkSession,
    scored: Paths,
    adjacency: Paths,
    folder: str,
    users: Sequence[int | str] = REPORT_USERS,
    k: int = DEFAULT_LENGTH,
    id_type: str = "bigint",
) -> DataFrame:
    """Complete a run from its partial candidate files without recomputing pair counts.

    Writes ``recommendations`` for all users and ``report.txt`` for the selected users under ``folder``.
    """
    filesystem.check_job_paths(
        spark, [*filesystem.as_list(scored), *filesystem.as_list(adjacency)], folder
    )
    merged_df = merge_scored_files(
        spark, scored, adjacency, f"{folder}/recommendations", k, id_type
    )
    return write_report(
        reports.build_report_users(merged_df, users), merged_df, f"{folder}/report.txt"
    )


def write_recommendations(recommendations_df: DataFrame, output: str) -> DataFrame:
    """Write ``user<TAB>id,id,...`` lines sorted by user id. The tab is written even for an empty list."""
    result_df = materialize(recommendations_df)
    write_lines(
        result_df,
        format_list_line("recommendations"),
        output,
        order_by=id_sort_key(result_df, "user_id"),
    )
    return result_df


def write_report(
    report_users_df: DataFrame, recommendations_df: DataFrame, output: str
) -> DataFrame:
    """Collect the report lines for a small set of users and write them to a single file."""
    report_df = materialize(reports.report_lines(report_users_df, recommendations_df))
    text = "".join(
        f"{row.line}\n" for row in sorted(report_df.collect(), key=lambda row: row.slot)
    )
    filesystem.write_small_file(report_df.sparkSession, output, text)
    return report_df
