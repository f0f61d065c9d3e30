"""Triangle-based metrics: friendship strength and local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from kithmark.functions.ids import unordered_pair
from kithmark.operators.graph.lists import pair_count
from kithmark.operators.network.graph import Network
from kithmark.plans.partitioning import skew_aware_join, estimate_task_count
from kithmark.plans.scratch import materialize, save


def friendship_strength(network: Network) -> DataFrame:
    """Compute each friendship's ``mutual_friends`` and the Jaccard ``overlap`` of the users' other friends."""
    edge_triangles = _triangles_by_edge(network)
    base_edges = edge_triangles.select(
        *unordered_pair("first", "second"),
        size("thirds").alias("mutual"),
        col("degrees")
    )
    closing_edges = (
        edge_triangles.select("first", "second", explode("thirds").alias("third"))
        .select(explode(array("first", "second")).alias("end"), "third")
        .select(*unordered_pair("end", "third"), lit(1), lit(0))
    )
    union_size = col("degrees") - 2 - col("mutual_friends")
    return (
        base_edges.union(closing_edges)
        .groupBy("user_a", "user_b")
        .agg(F.sum("mutual").alias("mutual_friends"), F.max("degrees").alias("degrees"))
        .withColumn(
            "overlap", coalesce(try_divide("mutual_friends", union_size), lit(0.0))
        )
        .drop("degrees")
    )


def clustering(network: Network) -> DataFrame:
    """Compute each user's number of ``triangles`` and local ``clustering`` coefficient."""
    partial_counts = (
        _triangles_by_edge(network)
        .select(
            size("thirds").alias("n"),
            posexplode(concat(array("first", "second"), "thirds")),
        )
        .select(
            col("col").alias("user_id"),
            when(col("pos") < 2, col("n")).otherwise(1).alias("n"),
        )
    )
    triangle_counts = partial_counts.groupBy("user_id").agg(
        F.sum("n").alias("triangles")
    )
    coefficient = try_divide("triangles", pair_count(col("friend_count")))
    return (
        network.users.join(triangle_counts, "user_id", "left")
        .fillna(0, ["triangles"])
        .withColumn("clustering", coalesce(coefficient, lit(0.0)))
    )


def _triangles_by_edge(network: Network) -> DataFrame:
    """Return one row per edge, with the third node of each triangle assigned to it in ``thirds``.

    Edges are oriented towards their higher-degree endpoint. This bounds every out-degree by
    ``sqrt(2 * edge_count)``, regardless of friend count. Each triangle is found exactly once, on
    the edge between its two lowest-degree nodes.
    """
    friend_degrees = network.send(
        network.users.select("user_id"),
        col("user_id").alias("first"),
        col("friend_count").alias("degree"),
    )
    edge = struct(
        col("user_id").alias("second"),
        (col("degree") + col("friend_count")).alias("degrees"),
    )
    oriented_adjacency = materialize(
        skew_aware_join(friend_degrees, save(network.users), ["user_id"])
        .filter("degree < friend_count OR (degree = friend_count AND first < user_id)")
        .groupBy("first")
        .agg(collect_list(edge).alias("edges"))
    )
    successors = col("edges.second")
    estimated_cost = (
        oriented_adjacency.agg(F.sum(F.pow(size("edges"), 2))).first()[0] or 0
    )
    edges = oriented_adjacency.repartition(
        estimate_task_count(oriented_adjacency.sparkSession, estimated_cost)
    ).select("first", successors.alias("above_first"), inline("edges"))
    successor_lookup = save(
        oriented_adjacency.select(
            col("first").alias("second"), successors.alias("above_second")
        )
    )
    common_successors = coalesce(
        array_intersect("above_first", "above_second"), array()
    )
    return skew_aware_join(edges, successor_lookup, ["second"], "left").select(
        "first", "second", "degrees", common_successors.alias("thirds")
    )
