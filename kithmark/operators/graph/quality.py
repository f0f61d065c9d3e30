"""Detect and repair data quality violations in the input.

A valid graph has one list per user, no duplicate friends, and every friendship listed on both sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    isnull,
    lit,
    nullif,
    size,
    sort_array,
    when,
)

from kithmark.operators.graph.lists import listed_pairs, owner_and_friends

PROBLEMS = (
    "extra_rows",
    "null_item",
    "repeated_friend",
    "self_listed",
    "one_sided",
    "no_row",
)


def audit(raw_lists: DataFrame) -> DataFrame:
    """Report violations as ``user_id``, ``problem`` and ``occurrences``. The input lists may contain nulls."""
    with_original = raw_lists.withColumn("given", coalesce("friends", array()))
    lists = with_original.withColumn("friends", array_compact("given"))
    length = size("friends")
    row_checks = lists.select(
        "user_id",
        lit(1).alias("rows"),
        (size("given") - length).alias("null_item"),
        (length - size(array_distinct("friends"))).alias("repeated_friend"),
        (length - size(array_remove("friends", col("user_id")))).alias("self_listed"),
    )
    symmetry_checks = (
        listed_pairs(lists)
        .filter("a_lists_b != b_lists_a")
        .selectExpr(
            "stack(2, user_a, int(a_lists_b), int(b_lists_a), user_b, int(b_lists_a), int(a_lists_b))"
            " AS (user_id, one_sided, unanswered)"
        )
    )
    checks = row_checks.unionByName(symmetry_checks, allowMissingColumns=True)
    totals = checks.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in checks.columns[1:])
    )
    return (
        totals.withColumns(
            {
                "extra_rows": col("rows") - 1,
                "no_row": when(isnull("rows"), col("unanswered")),
            }
        )
        .unpivot("user_id", list(PROBLEMS), "problem", "occurrences")
        .filter(col("occurrences") > 0)
    )


def repair(lists: DataFrame) -> DataFrame:
    """Return one valid, sorted friend list per user, with the number of friends ``added``.

    Edges are deduplicated before a user's friends are collected, so the final group is no larger
    than the resulting list.
    """
    # Including the owner adds a placeholder self-loop that preserves users with no friends.
    edges = lists.select("user_id", explode(owner_and_friends()).alias("friend_id"))
    symmetric_edges = edges.selectExpr(
        "stack(2, user_id, friend_id, true, friend_id, user_id, false) AS (user_id, friend_id, listed)"
    )
    distinct_edges = symmetric_edges.groupBy("user_id", "friend_id").agg(
        bool_or("listed").alias("listed")
    )
    friend = nullif("friend_id", "user_id")
    return distinct_edges.groupBy("user_id").agg(
        sort_array(collect_list(friend)).alias("friends"),
        count_if(~col("listed")).alias("added"),
    )
