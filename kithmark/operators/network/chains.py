"""Path compression for chains of users with exactly two friends (degree-2 nodes)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kithmark.plans.partitioning import skew_aware_join
from kithmark.plans.scratch import save


def chain_ends(chain_edges: DataFrame) -> DataFrame:
    """For each chain node and direction, return the first non-chain node as ``end`` and the path ``length``.

    ``chain_edges`` has ``user_id`` and ``friend_id`` for both neighbors of every chain node. Each
    iteration doubles the path length (pointer jumping), so the iteration count is logarithmic in the
    length of the longest chain. Nodes in an isolated cycle have no endpoints and produce no rows.
    """
    paths = save(
        chain_edges.selectExpr(
            "*", "friend_id AS end", "user_id AS last", "1 AS length", "true AS is_open"
        )
    )
    for _ in range(paths.count.bit_length()):
        next_paths = paths.renamed(
            "end", "first", "next_end", "next_last", "next_length", "next_is_open"
        )
        extended = (
            skew_aware_join(paths.rows.filter("is_open"), next_paths, ["end"], "left")
            .filter("first IS NULL OR first != last")
            .selectExpr(
                "user_id",
                "friend_id",
                "coalesce(next_end, end) AS end",
                "coalesce(next_last, last) AS last",
                "length + coalesce(next_length, 0) AS length",
                "coalesce(next_is_open, false) AS is_open",
            )
        )
        previous = paths
        paths = save(extended.union(paths.rows.filter("NOT is_open")), col("is_open"))
        previous.discard()
        if not paths.count:
            break
    return paths.rows.filter("NOT is_open").select("user_id", "end", "length")
