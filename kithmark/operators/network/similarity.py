"""Two-hop reach estimates and Jaccard similarity between friend sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
)

from kithmark.operators.network.graph import Network
from kithmark.plans.ordering import with_running_total
from kithmark.plans.partitioning import tiled_join
from kithmark.plans.scratch import materialize


def second_degree_reach(network: Network, precision: int = 12) -> DataFrame:
    """Estimate each user's ``reach``: the number of other users within two hops.

    Each user sends their friends a HyperLogLog sketch of their neighbourhood, with ``2 ** precision``
    registers, instead of the full adjacency list. The default has a standard error of 1.6% and is
    nearly exact up to a few hundred users.
    """
    members = network.send(
        network.users.select("user_id"), col("user_id").alias("member"), to_self=True
    )
    sketches = members.groupBy("user_id").agg(
        hll_sketch_agg("member", precision).alias("circle")
    )
    reach_estimates = (
        network.send(sketches, "circle")
        .groupBy("user_id")
        .agg((hll_sketch_estimate(hll_union_agg("circle")) - 1).alias("reach"))
    )
    return network.users.join(reach_estimates, "user_id", "left").withColumn(
        "reach", greatest("reach", "friend_count")
    )


def similar_users(
    network: Network, threshold: float = 0.5, min_friends: int = 5
) -> DataFrame:
    """Find all user pairs whose friend sets have a Jaccard ``similarity`` of at least ``threshold``.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with friend lists sorted by ascending
    degree, two similar users must share a friend in both prefixes. Comparing only those pairs
    avoids generating candidates from high-degree friends without missing any matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    candidates = materialize(_prefix_candidates(network, threshold, min_friends))
    with_friends_a = network.with_friends(
        candidates.withColumnRenamed("user_a", "user_id")
    ).selectExpr(
        "user_id AS user_a",
        "user_b AS user_id",
        "friends AS friends_a",
        "friend_count AS count_a",
        "block AS block_a",
        "blocks AS blocks_a",
    )
    min_block_count = least("blocks", "blocks_a")
    intersection_size = F.sum(F.size(array_intersect("friends", "friends_a")))
    union_size = F.max(col("count_a") + col("friend_count")) - intersection_size
    return (
        network.with_friends(with_friends_a)
        .filter(col("block") % min_block_count == col("block_a") % min_block_count)
        .groupBy("user_a", col("user_id").alias("user_b"))
        .agg(
            intersection_size.alias("mutual_friends"),
            (intersection_size / union_size).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _prefix_candidates(
    network: Network, threshold: float, min_friends: int
) -> DataFrame:
    """Return the candidate pairs that pass the prefix, length and positional filters."""
    friends = network.send(
        network.users.select("user_id"),
        col("user_id").alias("friend"),
        col("friend_count").alias("popularity"),
    )
    ranked_friends = with_running_total(
        friends, lit(1), ["popularity", "friend"], by=["user_id"]
    ).select(
        "friend",
        "user_id",
        col("group_total").alias("size"),
        expr("group_total - running + 1").alias("rest"),
    )
    size, suffix_length = col("size"), col("rest")
    prefixes = materialize(
        ranked_friends.filter(
            (size >= min_friends)
            & _at_least_with_tolerance(suffix_length, threshold * size)
        )
    )
    # The overlap must cover a larger fraction of the smaller set in a pair, so its prefix is shorter.
    short_prefixes = prefixes.filter(
        _at_least_with_tolerance(suffix_length, 2 * threshold / (1 + threshold) * size)
    ).toDF("friend", "other_id", "other_size", "other_rest")
    other_size = col("other_size")
    return (
        tiled_join(prefixes, short_prefixes, ["friend"])
        .filter("other_size < size OR (other_size = size AND other_id < user_id)")
        .filter(
            _at_least_with_tolerance(
                least(suffix_length, "other_rest"),
                threshold / (1 + threshold) * (size + other_size),
            )
        )
        .select(
            least("user_id", "other_id").alias("user_a"),
            greatest("user_id", "other_id").alias("user_b"),
        )
        .distinct()
    )


def _at_least_with_tolerance(count: Column, bound: Column) -> Column:
    """Check ``count >= bound`` with a tolerance so floating-point error does not drop valid pairs."""
    return count >= bound - 1e-6
