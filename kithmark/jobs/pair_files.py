"""Jobs that export pair evidence and pair counts, and convert pair counts into candidate lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substring_index

from kithmark.functions.ids import DEFAULT_SHARDS, id_sort_key
from kithmark.jobs.recommendations import parse_lists, write_recommendations
from kithmark.operators.graph import pairs, ranking
from kithmark.plans.scratch import materialize
from kithmark.sources import filesystem
from kithmark.sources.filesystem import Paths
from kithmark.sources.graph_formats import (
    parse_pair_counts,
    parse_scored,
    format_tsv_line,
)
from kithmark.sources.outputs import get_overwrite_writer
from kithmark.sources.text_files import read_lines, read_numbered_lines, write_lines


def export_pair_evidence(
    spark: SparkSession, source: Paths, output: str, id_type: str = "bigint"
) -> DataFrame:
    """Write ``pair<TAB>-1`` for each friend list entry and ``pair<TAB>owner`` for each pair within a list."""
    filesystem.check_job_paths(spark, source, output)
    lists_df = materialize(parse_lists(spark, source, id_type, for_pair_files=True))
    write_lines(
        pairs.pair_markers(lists_df), format_tsv_line("pair_key", "marker"), output
    )
    return spark.read.text(output, lineSep="\n").select(
        *_parse_pair_and_value("marker", id_type)
    )


def export_pair_shards(
    spark: SparkSession,
    source: Paths,
    output: str,
    shards: int = DEFAULT_SHARDS,
    id_type: str = "bigint",
) -> DataFrame:
    """Write ``pair<TAB>count`` for each pair of non-friends with a mutual friend, in ``shard=N`` partitions."""
    filesystem.check_job_paths(spark, source, output)
    lists_df = materialize(parse_lists(spark, source, id_type, for_pair_files=True))
    write_shards(pairs.candidate_pairs(lists_df), output, shards)
    return read_shards(spark, output)


def write_shards(counts_df: DataFrame, output: str, shards: int) -> None:
    """Write pair counts by shard. Every task writes to every shard, so the shard count does not limit parallelism."""
    lines_df = pairs.assign_shards(counts_df, shards).select(
        format_tsv_line("pair_key", "mutual_count"), "shard"
    )
    get_overwrite_writer(lines_df, output).partitionBy("shard").text(
        output, lineSep="\n"
    )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_shards` as ``pair_key``, ``shard`` and ``mutual_count``."""
    key_col, count_col = _parse_pair_and_value("mutual_count", "bigint")
    lines_df = spark.read.text(folder, lineSep="\n")
    # An empty output has no partition directories, so the shard column is missing.
    shard_col = col("shard") if "shard" in lines_df.columns else lit(None)
    return lines_df.select(key_col, shard_col.cast("int").alias("shard"), count_col)


def export_candidate_lists(
    spark: SparkSession, source: Paths, output: str, id_type: str = "bigint"
) -> DataFrame:
    """Write each user's full ranked ``candidate:count`` list, using each pair's last record in file and line order."""
    filesystem.check_job_paths(spark, source, output)
    latest_df = materialize(
        pairs.latest_counts(
            parse_pair_counts(read_numbered_lines(spark, source), id_type)
        )
    )
    lists_df = materialize(ranking.candidate_lists(pairs.to_directed_pairs(latest_df)))
    write_lines(
        lists_df,
        format_tsv_line("user_id", "candidates"),
        output,
        order_by=id_sort_key(lists_df, "user_id"),
    )
    return lists_df


def merge_partial_results(
    spark: SparkSession,
    pair_counts: Paths,
    scored: Paths,
    folder: str,
    k: int = ranking.DEFAULT_LENGTH,
    id_type: str = "bigint",
) -> DataFrame:
    """Merge pair-count files and scored files into top-k recommendations for each user with candidates.

    Writes two outputs under ``folder``: ``candidates`` holds the ranked lists built from the pair
    counts, and ``recommendations`` holds the result of summing those with the scored files.
    """
    filesystem.check_job_paths(
        spark, [*filesystem.as_list(pair_counts), *filesystem.as_list(scored)], folder
    )
    export_candidate_lists(spark, pair_counts, f"{folder}/candidates", id_type)
    lines_df = read_lines(spark, [f"{folder}/candidates", *filesystem.as_list(scored)])
    scores_df = materialize(ranking.merge_scores(parse_scored(lines_df, id_type)))
    counts_df = scores_df.groupBy("user_id").agg(count("*").alias("candidate_count"))
    top_k_df = counts_df.join(
        ranking.collect_ranked(ranking.rank_candidates(scores_df, k)), "user_id"
    )
    return write_recommendations(top_k_df, f"{folder}/recommendations")


def _parse_pair_and_value(value_name: str, value_type: str) -> tuple[Column, Column]:
    """Split a line into pair key and value. Lines written by this module need no validation or CSV parser."""
    key, value = (substring_index("value", "\t", index) for index in (1, -1))
    return key.alias("pair_key"), value.cast(value_type).alias(value_name)
