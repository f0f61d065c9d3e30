"""Connected components of any edge table, by randomised contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from kithmark.plans.partitioning import skew_aware_join
from kithmark.plans.scratch import Saved, save


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with its ``component_id`` and ``component_size``.

    The component id is the smallest reachable node. In each iteration, every node picks the node
    with the smallest hash among itself and its neighbours as its representative, and nodes with the
    same representative are contracted (Bögeholz, Brand and Todor, 2020). The graph shrinks by a
    constant factor each time, so a long chain takes a logarithmic number of iterations.
    """
    remaining_edges = save(edges.toDF("a", "b"))
    mappings: list[Saved] = []
    while remaining_edges.count or not mappings:
        mappings.append(
            save(_assign_representatives(remaining_edges.rows, seed=len(mappings)))
        )
        previous_edges = remaining_edges
        remaining_edges = save(_contract_edges(remaining_edges.rows, mappings[-1]))
        previous_edges.discard()

    labels = mappings.pop()
    while mappings:
        labels = save(_compose_representatives(mappings.pop().rows, labels))
    component_sizes = labels.rows.groupBy("leader").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return skew_aware_join(labels.rows, save(component_sizes), ["leader"]).drop(
        "leader"
    )


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative (``leader``) for this iteration."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("leader"),
            least(hash_a, hash_b).alias("draw"),
        )
        .groupBy("node")
        .agg(min_by("leader", "draw").alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: Saved) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    partially_mapped = skew_aware_join(
        edges.toDF("node", "b"), representatives, ["node"]
    ).selectExpr("leader AS a", "b AS node")
    return (
        skew_aware_join(partially_mapped, representatives, ["node"])
        .filter("a != leader")
        .selectExpr("least(a, leader) AS a", "greatest(a, leader) AS b")
        .distinct()
    )


def _compose_representatives(
    earlier_mapping: DataFrame, later_mapping: Saved
) -> DataFrame:
    """Compose two node-to-representative mappings.

    A representative missing from ``later_mapping`` is kept, as its component was already fully contracted.
    """
    joined = skew_aware_join(
        earlier_mapping.toDF("member", "node"), later_mapping, ["node"], "left"
    )
    return joined.selectExpr("member AS node", "coalesce(leader, node) AS leader")
