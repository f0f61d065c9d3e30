"""Build ranked lists from scored candidates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    replace,
    rint,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DoubleType

from kithmark.functions.ids import join_with_commas, id_sort_key, sorted_ids
from kithmark.plans.ordering import top_k_per_group
from kithmark.plans.partitioning import find_skewed_keys

DEFAULT_LENGTH = 10
CANDIDATES_PER_PIECE = 1_000_000


def ranking_order(scored: DataFrame, score: str, decimals: int = 9) -> list[Column]:
    """Return the sort keys for ranking: score descending, then candidate id ascending.

    Floating-point scores are rounded to ``decimals`` places for comparison, so that summation
    order cannot affect tie-breaking.
    """
    is_double = isinstance(scored.schema[score].dataType, DoubleType)
    score_key = rint(col(score) * 10**decimals) if is_double else col(score)
    return [score_key.desc(), id_sort_key(scored, "candidate_id")]


def rank_candidates(
    scored: DataFrame,
    k: int = DEFAULT_LENGTH,
    score: str = "mutual_count",
    decimals: int = 9,
) -> DataFrame:
    """Return ``user_id``, ``slot``, ``candidate_id`` and the score for each user's top ``k`` candidates."""
    ranked = top_k_per_group(
        scored, ["user_id"], ranking_order(scored, score, decimals), k
    )
    return ranked.select("user_id", "slot", "candidate_id", score)


def merge_scores(scored: DataFrame) -> DataFrame:
    """Sum the partial counts per user and candidate, keeping zero and negative totals.

    The sum is a decimal because adding a few 18-digit counts can overflow a bigint.
    """
    total = F.sum(col("mutual_count").cast("decimal(28,0)"))
    return scored.groupBy("user_id", "candidate_id").agg(total.alias("mutual_count"))


def collect_ranked(ranked: DataFrame) -> DataFrame:
    """Collect top-k rows into a ``recommendations`` array per ``user_id``, ordered by slot."""
    sorted_candidates = sort_array(collect_list(struct("slot", "candidate_id")))
    return ranked.groupBy("user_id").agg(
        sorted_candidates["candidate_id"].alias("recommendations")
    )


def fill_missing_users(users: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Left join users to their recommendations, defaulting to an empty array."""
    joined = users.join(recommendations, "user_id", "left")
    return joined.withColumn("recommendations", coalesce("recommendations", array()))


def candidate_lists(
    scored: DataFrame, size_estimates: DataFrame | None = None
) -> DataFrame:
    """Format each user's ``candidates`` as ``id:count,...`` in rank order, without truncation.

    A skewed user's candidates are sorted across all tasks and formatted in chunks, so only the
    final concatenation runs in a single task. Skew is detected by counting ``scored``, or from
    ``size_estimates``, a cheaper DataFrame whose ``reach`` column sums to an upper bound on the
    candidate count of each ``user_id``.
    """
    sizes = (
        scored.withColumn("reach", lit(1)) if size_estimates is None else size_estimates
    )
    skewed_keys = find_skewed_keys(
        sizes, ["user_id"], CANDIDATES_PER_PIECE, weight=col("reach")
    )
    if skewed_keys is None:
        return _format_lists_unchunked(scored)
    non_skewed = _format_lists_unchunked(
        scored.join(skewed_keys, "user_id", "left_anti")
    )
    return non_skewed.union(
        _format_lists_chunked(scored.join(skewed_keys, "user_id", "left_semi"))
    )


def _format_lists_unchunked(scored: DataFrame) -> DataFrame:
    """Format lists by sorting plain ids within each count, which is several times faster than sorting pairs."""
    suffix = concat(lit(":"), col("mutual_count").cast("string"))
    tied_ids = join_with_commas(sorted_ids(scored, "candidate_id"))
    items = concat(replace(tied_ids, lit(","), concat(suffix, lit(","))), suffix)
    by_count = (
        scored.repartition("user_id")
        .groupBy("user_id", "mutual_count")
        .agg(items.alias("items"))
    )
    return _concat_in_rank_order(
        by_count.withColumn("rank", -col("mutual_count")), "user_id"
    ).drop("rank")


def _format_lists_chunked(scored: DataFrame) -> DataFrame:
    rank = struct(-col("mutual_count"), id_sort_key(scored, "candidate_id"))
    items = scored.withColumns(
        {"rank": rank, "items": concat_ws(":", "candidate_id", "mutual_count")}
    )
    partitioned = items.repartitionByRange("user_id", "rank").withColumn(
        "piece", spark_partition_id()
    )
    chunks = _concat_in_rank_order(partitioned, "user_id", "piece").withColumnRenamed(
        "candidates", "items"
    )
    return _concat_in_rank_order(chunks, "user_id").drop("rank")


def _concat_in_rank_order(df: DataFrame, *by: str) -> DataFrame:
    """Return each group's minimum ``rank`` and its ``items`` concatenated in rank order as ``candidates``."""
    ordered = sort_array(collect_list(struct("rank", "items")))
    return df.groupBy(*by).agg(
        F.min("rank").alias("rank"),
        array_join(ordered["items"], ",").alias("candidates"),
    )
