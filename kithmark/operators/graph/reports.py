"""Recommendation reports for selected users, and the mutual friends that explain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    format_string,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    sort_array,
)

from kithmark.functions.ids import join_with_commas
from kithmark.operators.graph.ranking import fill_missing_users
from kithmark.plans.ordering import with_row_number
from kithmark.plans.partitioning import skew_aware_join, tiled_join
from kithmark.plans.scratch import materialize, save

# Users included in the standard report, in output order.
REPORT_USERS = (924, 8941, 8942, 9019, 9020, 9021, 9022, 9990, 9992, 9993)


def build_report_users(graph: DataFrame, user_ids: Sequence[int | str]) -> DataFrame:
    """Build ``slot`` and ``user_id`` rows from a small sequence of ids, cast to the graph's id type."""
    ids = array(*map(lit, user_ids)).cast(
        f"array<{graph.schema['user_id'].dataType.simpleString()}>"
    )
    exploded = graph.sparkSession.range(1, numPartitions=1).select(
        posexplode(ids).alias("place", "user_id")
    )
    return exploded.select((col("place") + 1).alias("slot"), "user_id")


def report_lines(report_users: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return ``slot``, ``user_id`` and a formatted ``line`` for each user from :func:`build_report_users`."""
    text = coalesce(
        nullif(join_with_commas("recommendations"), lit("")),
        lit("No recommendations found"),
    )
    line = format_string("User %s: %s", "user_id", text)
    matched = recommendations.join(report_users, "user_id", "left_semi")
    return fill_missing_users(report_users, matched).select(
        "slot", "user_id", line.alias("line")
    )


def requested_users(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids in the requests."""
    return requests.select("user_id").dropna().distinct()


def join_request_recommendations(
    requests: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return each request with its ``slot`` within the report and the user's ``recommendations``."""
    numbered = with_row_number(requests, ["request_id"], by=["report_id"])
    return fill_missing_users(numbered, materialize(recommendations)).select(
        "request_id", "report_id", col("slot").cast("int"), "user_id", "recommendations"
    )


def report_overlap(requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """Count the recommendations shared by each pair of users in a report, omitting pairs with none.

    The candidate is part of the join key, so each output row aggregates at most ``k`` rows.
    """
    users = requests.select("report_id", "user_id").dropna().distinct()
    candidates = materialize(
        users.join(materialize(ranked), "user_id").select(
            "report_id", "candidate_id", "user_id"
        )
    )
    left, right = (
        candidates.withColumnRenamed("user_id", name) for name in ("user_a", "user_b")
    )
    return (
        tiled_join(left, right, ["report_id", "candidate_id"])
        .filter("user_a < user_b")
        .groupBy("report_id", "user_a", "user_b")
        .agg(count("*").alias("shared"))
    )


def with_mutual_friends(ranked: DataFrame, lists: DataFrame) -> DataFrame:
    """Add ``via``, the sorted owners of the lists that contain both the user and the candidate.

    Each list entry is joined to its user's few candidates, then semi-joined against the same list,
    which avoids expanding lists into pairs.
    """
    ranked = materialize(ranked)
    candidates = save(ranked.select("user_id", "candidate_id"))
    entries = materialize(
        lists.select(
            monotonically_increasing_id().alias("list_id"),
            col("user_id").alias("owner"),
            "friends",
        )
        .select("list_id", "owner", explode("friends").alias("user_id"))
        .groupBy("list_id", "owner", "user_id")
        .agg((count("*") > 1).alias("repeated"))
    )
    list_members = entries.select("list_id", col("user_id").alias("candidate_id"))
    mutual_friends = (
        skew_aware_join(entries, candidates, ["user_id"])
        .filter("repeated OR user_id != candidate_id")
        .join(list_members, ["list_id", "candidate_id"], "left_semi")
        .groupBy("user_id", "candidate_id")
        .agg(sort_array(collect_set("owner")).alias("via"))
    )
    return ranked.join(mutual_friends, ["user_id", "candidate_id"]).select(
        *ranked.columns, "via"
    )
