"""Friend recommendations: for each user, the non-friends who co-occur with them in the most lists.

All functions are exact for lists of any length, unless named as approximate. Passing ``users``, a
DataFrame of distinct ``user_id`` values, computes only their rows, still using the whole graph.
Inputs are read several times, so pass scans or materialized results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    greatest,
    lit,
    ln,
    rint,
    size,
    sort_array,
)

from kithmark.functions.ids import has_text_ids
from kithmark.operators.graph.lists import all_users, clean_lists
from kithmark.operators.graph.long_lists import Cohorts
from kithmark.operators.graph.partners import Deliveries, SkewLimits, chunk_lists
from kithmark.operators.graph.ranking import (
    DEFAULT_LENGTH,
    collect_ranked,
    fill_missing_users,
    rank_candidates,
)

APPROXIMATE_CHUNK = 200


def top_candidates(
    lists: DataFrame,
    k: int = DEFAULT_LENGTH,
    users: DataFrame | None = None,
    limits: SkewLimits = SkewLimits(),
) -> DataFrame:
    """Return each user's top ``k`` candidates, breaking ties by the smaller id.

    The output columns are ``user_id``, ``slot``, ``candidate_id`` and ``mutual_count``.
    """
    ranked = _top_k_partners(lists, None, k, users, limits)
    return ranked.withColumnRenamed("score", "mutual_count")


def recommend(
    lists: DataFrame,
    k: int = DEFAULT_LENGTH,
    users: DataFrame | None = None,
    limits: SkewLimits = SkewLimits(),
) -> DataFrame:
    """Return ``user_id`` and a possibly empty ``recommendations`` array for every user."""
    recommendations = collect_ranked(top_candidates(lists, k, users, limits))
    # Use a sort-merge join: Spark estimates the result size from the much smaller input and might broadcast it.
    return fill_missing_users(
        all_users(lists) if users is None else users, recommendations.hint("merge")
    )


def weighted_candidates(
    lists: DataFrame, k: int = DEFAULT_LENGTH, limits: SkewLimits = SkewLimits()
) -> DataFrame:
    """Return the top candidates by Adamic-Adar ``score``, where a list of ``d`` friends adds ``1 / ln(d)``.

    Duplicates and the owner are removed from each list first.
    """
    deduplicated = lists.withColumn(
        "friends", array_except("friends", array("user_id"))
    )
    weight = 1 / ln(greatest(size("friends"), lit(2)))
    # Sums of multiples of 2^-46 are exact below 128, so both users in a pair get the same score.
    return _top_k_partners(
        deduplicated, rint(weight * 2.0**46) / 2.0**46, k, None, limits
    )


def approximate_candidates(
    lists: DataFrame, k: int = DEFAULT_LENGTH, chunk: int = APPROXIMATE_CHUNK
) -> DataFrame:
    """Approximate :func:`top_candidates` with an ``estimate`` column, at a cost linear in the number of entries.

    Lists longer than ``chunk`` are split into separate lists of that size. The estimate never
    exceeds the true count, and is exact for pairs that share no such list.
    """
    sorted_df = lists.withColumn("friends", sort_array("friends"))
    ranked = top_candidates(
        chunk_lists(sorted_df, lit(chunk)), k, limits=SkewLimits(long_list=chunk)
    )
    return ranked.withColumnRenamed("mutual_count", "estimate")


def _top_k_partners(
    lists: DataFrame,
    weight: Column | None,
    k: int,
    users: DataFrame | None,
    limits: SkewLimits,
) -> DataFrame:
    # Saving a table makes its array elements nullable. Marking them non-null lets Spark sort ids without boxing.
    weighted = clean_lists(lists).withColumn(
        "weight", lit(1) if weight is None else weight
    )
    deliveries = Deliveries.measure(weighted, users, limits)
    top_k = k if weight is None and not has_text_ids(lists) else None
    if not deliveries.reach_long_list:
        return rank_candidates(deliveries.scores(top_k), k, "score")
    cohorts = Cohorts.find(weighted, users, deliveries.long_list)
    non_cohort_scores = deliveries.scores(top_k, without=cohorts.users)
    cohort_scores = cohorts.contenders(deliveries.scores(only=cohorts.users), k)
    return rank_candidates(non_cohort_scores, k, "score").union(
        rank_candidates(cohort_scores, k, "score")
    )
