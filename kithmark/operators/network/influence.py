"""Global and personalised PageRank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    try_divide,
)

from kithmark.operators.graph.ranking import DEFAULT_LENGTH, rank_candidates
from kithmark.operators.network.graph import Network
from kithmark.plans.iteration import iterate

DAMPING = 0.85


def pagerank(network: Network, steps: int = 20, damping: float = DAMPING) -> DataFrame:
    """Compute each user's PageRank ``score`` after ``steps`` iterations from a uniform distribution.

    Scores sum to 1. Isolated users (dangling nodes) distribute their score across all users. They
    all have the same score, so their contribution is derived from their count without another scan.
    """
    is_isolated = col("friend_count") == 0
    user_count, isolated_count = network.users.agg(
        greatest(count("*"), lit(1)), count_if(is_isolated)
    ).first()
    isolated_score = 1 / user_count

    def update_scores(scores: DataFrame) -> DataFrame:
        nonlocal isolated_score
        isolated_score = (
            1 - damping + damping * isolated_count * isolated_score
        ) / user_count
        contributions = network.send(
            scores, try_divide("score", "friend_count").alias("share")
        )
        return contributions.groupBy("user_id").agg(
            (isolated_score + damping * F.sum("share")).alias("score")
        )

    scores = iterate(
        network.users.filter(~is_isolated).select(
            "user_id", lit(1 / user_count).alias("score")
        ),
        update_scores,
        steps,
    )
    return scores.union(
        network.users.filter(is_isolated).select("user_id", lit(isolated_score))
    )


def random_walk_candidates(
    network: Network,
    sources: Sequence[int],
    k: int = DEFAULT_LENGTH,
    steps: int = 10,
    damping: float = DAMPING,
) -> DataFrame:
    """Return each source's top ``k`` non-friends by personalised PageRank ``score``.

    All sources are computed together with one score column each, so this suits a few dozen sources.
    """
    if not sources:
        raise ValueError("at least one source is needed")
    source_by_column = {
        f"walk_{index}": source for index, source in enumerate(dict.fromkeys(sources))
    }
    source_users = network.users.filter(
        col("user_id").isin(*source_by_column.values())
    ).select("user_id")
    source_indicators = [
        f"double(user_id = {int(source)}) AS {column}"
        for column, source in source_by_column.items()
    ]
    initial_scores = source_users.selectExpr("user_id", *source_indicators)
    restart_scores = initial_scores.selectExpr(
        "user_id", *(f"{1 - damping}D * {column}" for column in source_by_column)
    )
    contributions = [
        expr(f"try_divide({damping}D * {column}, friend_count) AS {column}")
        for column in source_by_column
    ]
    score_sums = [F.sum(column).alias(column) for column in source_by_column]

    def update_scores(scores: DataFrame) -> DataFrame:
        return (
            network.send(scores, *contributions)
            .union(restart_scores)
            .groupBy("user_id")
            .agg(*score_sums)
        )

    score_by_source = create_map(
        *(
            item
            for column, source in source_by_column.items()
            for item in (lit(source).cast("bigint"), column)
        )
    )
    scores = iterate(initial_scores, update_scores, steps).select(
        col("user_id").alias("candidate_id"),
        explode(score_by_source).alias("user_id", "score"),
    )
    excluded_pairs = network.send(
        source_users, col("user_id").alias("source"), to_self=True
    ).toDF("candidate_id", "user_id")
    candidates = scores.filter("score > 0").join(
        excluded_pairs, ["user_id", "candidate_id"], "left_anti"
    )
    return rank_candidates(candidates, k, "score", decimals=12)
