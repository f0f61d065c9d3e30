"""Breadth-first searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, least, lit, size

from kithmark.operators.graph.ranking import DEFAULT_LENGTH
from kithmark.operators.network.chains import chain_ends
from kithmark.operators.network.graph import Network
from kithmark.plans.ordering import top_k_per_group
from kithmark.plans.scratch import materialize, save, union_materialized

NEAR_LEVELS = 6


def highest_degree_user(network: Network) -> DataFrame:
    """Return the ``user_id`` with the most friends, breaking ties by smallest id."""
    return (
        network.users.orderBy(desc("friend_count"), "user_id")
        .limit(1)
        .select("user_id")
    )


def distances_from(
    network: Network, sources: DataFrame, max_bfs_levels: int = NEAR_LEVELS
) -> DataFrame:
    """Compute each user's ``hops`` from the nearest source and their predecessor, ``via_id``.

    The predecessor is the smallest friend id one hop closer to a source. Both columns are null for
    unreachable users. A neighbour can only be in the previous, current or next BFS level, so the
    visited check needs just the last two levels. A few levels reach nearly all users. After
    ``max_bfs_levels``, Bellman-Ford handles the rest, crossing each degree-2 chain in one iteration.
    """
    id_type = sources.schema["user_id"].dataType
    levels = [
        save(
            sources.select(
                "user_id", lit(0).alias("hops"), lit(None).cast(id_type).alias("via_id")
            )
        )
    ]
    while levels[-1].count and len(levels) <= max_bfs_levels:
        hops = len(levels)
        messages = network.send(
            levels[-1].rows, lit(hops).alias("hops"), col("user_id").alias("via_id")
        )
        min_distances = (
            messages.union(union_materialized(levels[-2:]))
            .groupBy("user_id")
            .agg(F.min("hops").alias("hops"), F.min("via_id").alias("via_id"))
        )
        levels.append(save(min_distances.filter(col("hops") == hops)))
    visited = union_materialized(levels)
    if levels[-1].count:
        visited = visited.union(
            _bellman_ford_distances(network, visited, levels[-1].rows)
        )
    return network.users.select("user_id").join(visited, "user_id", "left")


def backfill(network: Network, k: int = DEFAULT_LENGTH) -> DataFrame:
    """Find the nearest candidates beyond two hops for users with fewer than ``k`` friends of friends.

    Returns ``user_id``, ``slot``, ``candidate_id`` and ``hops``, ranked by distance and then id.
    ``slot`` is offset by the number of friends of friends. Each BFS level either fills a slot or ends
    the user's search, so there are fewer than ``k`` levels.
    """
    friends, frontier = _initial_backfill_levels(network, k)
    previous_frontier = friends.select("source", "user_id")
    levels = []
    for hops in range(3, k + 3):
        level = save(
            _expand_frontier(network, frontier, previous_frontier, k).withColumn(
                "hops", lit(hops)
            ),
            col("filled") < k,
        )
        levels.append(level)
        if not level.count:
            break
        previous_frontier = frontier.select("source", "user_id")
        frontier = level.rows.filter(col("filled") < k)
    return union_materialized(levels).select(
        col("source").alias("user_id"),
        "slot",
        col("user_id").alias("candidate_id"),
        "hops",
    )


def _bellman_ford_distances(
    network: Network, visited: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Compute ``hops`` and ``via_id`` for users beyond the frontier by relaxing edges until convergence."""
    unvisited = network.adjacency.join(visited, "user_id", "left_anti")
    edges = materialize(
        unvisited.select(
            "user_id", explode("friends").alias("friend_id"), "friend_count"
        )
    )
    chain_endpoints = chain_ends(edges.filter("friend_count = 2").drop("friend_count"))
    weighted_edges = materialize(
        chain_endpoints.selectExpr(
            "stack(2, end, user_id, user_id, end) AS (user_id, target)", "length"
        )
        .union(
            edges.filter("friend_count != 2").selectExpr("friend_id", "user_id", "1")
        )
        .join(edges.selectExpr("user_id AS target"), "target", "left_semi")
    )
    distances = save(frontier.selectExpr("user_id", "hops", "true AS is_new"))
    while distances.count:
        messages = (
            distances.rows.filter("is_new")
            .join(weighted_edges, "user_id")
            .selectExpr("target", "hops + length", "NULL")
        )
        by_user = (
            distances.rows.selectExpr("user_id", "hops", "hops AS before")
            .union(messages)
            .groupBy("user_id")
        )
        min_distances = by_user.agg(
            F.min("hops").alias("hops"), expr("NOT min(hops) <=> min(before) AS is_new")
        )
        previous = distances
        distances = save(min_distances, col("is_new"))
        previous.discard()

    hops = distances.rows.select("user_id", "hops")
    return (
        edges.join(hops, "user_id")
        .join(
            hops.selectExpr("user_id AS friend_id", "hops + 1 AS hops"),
            ["friend_id", "hops"],
            "left_semi",
        )
        .groupBy("user_id", "hops")
        .agg(F.min("friend_id").alias("via_id"))
    )


def _initial_backfill_levels(network: Network, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the first two BFS levels for each ``source`` with fewer than ``k`` users at the second level."""
    # Prune users who have a friend with at least k more friends: that friend alone supplies k candidates.
    friend_degrees = network.send(
        network.users.select("user_id"), col("friend_count").alias("busiest")
    )
    sources = (
        friend_degrees.groupBy("user_id")
        .agg(F.max("busiest").alias("busiest"))
        .join(network.users, "user_id")
        .filter(col("busiest") - col("friend_count") < k)
        .select("user_id")
    )
    friends = materialize(
        network.send(
            sources, col("user_id").alias("source"), col("friend_count").alias("degree")
        )
    )
    second_level = materialize(
        _filter_unvisited(network.send(friends, "source", "degree"), friends, "degree")
    )
    underfilled_sources = (
        second_level.groupBy("source")
        .agg(count("*").cast("int").alias("filled"))
        .filter(col("filled") < k)
    )
    return friends, materialize(
        second_level.join(materialize(underfilled_sources), "source")
    )


def _expand_frontier(
    network: Network, frontier: DataFrame, previous_frontier: DataFrame, k: int
) -> DataFrame:
    """Return the unvisited users one hop beyond the frontier who rank in their source's top ``k``."""
    # A prefix of each sorted adjacency list is enough: at most the source's friends and k others were visited.
    prefix_length = least(col("degree") + 2 * k, size("friends")).cast("int")
    candidates = network.with_friends(
        frontier.select("source", "user_id", "degree", "filled")
    ).select(
        "source",
        "degree",
        "filled",
        explode(F.slice("friends", 1, prefix_length)).alias("user_id"),
    )
    visited = previous_frontier.union(frontier.select("source", "user_id"))
    return (
        top_k_per_group(
            _filter_unvisited(candidates, visited, "degree", "filled"),
            ["source"],
            ["user_id"],
            k,
        )
        .withColumn("slot", col("slot") + col("filled"))
        .filter(col("slot") <= k)
        .withColumn("filled", F.max("slot").over(Window.partitionBy("source")))
    )


def _filter_unvisited(
    candidates: DataFrame, visited: DataFrame, *extra_columns: str
) -> DataFrame:
    """Deduplicate each source's candidates, excluding visited users and the source itself."""
    visited_flags = visited.select("source", "user_id", lit(True).alias("seen"))
    return (
        candidates.filter("user_id != source")
        .unionByName(visited_flags, allowMissingColumns=True)
        .groupBy("source", "user_id")
        .agg(
            F.max("seen").alias("seen"),
            *(F.max(name).alias(name) for name in extra_columns)
        )
        .filter(col("seen").isNull())
        .drop("seen")
    )
