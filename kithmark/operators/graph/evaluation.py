"""Evaluation metrics for ranked recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
)

from kithmark.functions.ids import unordered_pair
from kithmark.operators.graph.lists import explode_friends, links, mentioned_ids
from kithmark.operators.graph.ranking import DEFAULT_LENGTH

_PAIR_COLUMNS = ["user_id", "candidate_id"]


def coverage(
    recommendations: DataFrame, lists: DataFrame, k: int = DEFAULT_LENGTH
) -> DataFrame:
    """Return the count and ``share`` of users for each recommendation ``list_length`` from 0 to ``k``."""
    ranks = recommendations.select("user_id", "slot").union(
        mentioned_ids(lists).withColumn("slot", lit(0))
    )
    lengths = ranks.groupBy("user_id").agg(F.max("slot").alias("length"))
    counts = lengths.agg(
        array(*(count_if(col("length") == n) for n in range(k + 1))).alias("counts"),
        count("*").alias("users"),
    )
    return counts.select(
        posexplode("counts").alias("list_length", "user_count"), "users"
    ).select(
        "list_length",
        "user_count",
        coalesce(try_divide("user_count", "users"), lit(0.0)).alias("share"),
    )


def exposure(recommendations: DataFrame) -> DataFrame:
    """Count total, top-ranked and reciprocal recommendations per candidate, excluding self-recommendations."""
    pairs = recommendations.filter("user_id != candidate_id").select(
        "*", *unordered_pair(*_PAIR_COLUMNS)
    )
    direction_count = count("*").over(Window.partitionBy("user_a", "user_b"))
    return (
        pairs.withColumn("directions", direction_count)
        .groupBy("candidate_id")
        .agg(
            count("*").alias("shown_to"),
            count_if(col("slot") == 1).alias("shown_first"),
            count_if(col("directions") == 2).alias("reciprocal"),
        )
    )


def ties_at_cutoff(recommendations: DataFrame, k: int = DEFAULT_LENGTH) -> DataFrame:
    """Find users whose candidates at ranks ``k`` and ``k + 1`` have the same score.

    ``recommendations`` must include the top ``k + 1`` ranks. ``tied_slots`` counts the top-``k``
    candidates with that ``mutual_count``, which were selected only because ties favor smaller IDs.
    """
    return (
        recommendations.groupBy("user_id", "mutual_count")
        .agg(
            count_if(col("slot") <= k).alias("tied_slots"),
            F.max("slot").alias("last_slot"),
        )
        .filter((col("tied_slots") > 0) & (col("last_slot") > k))
        .drop("last_slot")
    )


def hit_rate(
    recommendations: DataFrame,
    lists: DataFrame,
    future_lists: DataFrame,
    k: int = DEFAULT_LENGTH,
) -> DataFrame:
    """Compute precision and recall at cutoffs 1 to ``k`` against the new edges in ``future_lists``."""
    tagged_pairs = (
        recommendations.select(*_PAIR_COLUMNS, "slot")
        .unionByName(
            explode_friends(future_lists)
            .toDF(*_PAIR_COLUMNS)
            .withColumn("later", lit(True)),
            True,
        )
        .unionByName(
            links(lists).toDF(*_PAIR_COLUMNS).withColumn("before", lit(True)), True
        )
    )
    is_new = (
        F.max("later")
        & F.max("before").isNull()
        & (col("user_id") != col("candidate_id"))
    )
    pairs = tagged_pairs.groupBy(*_PAIR_COLUMNS).agg(
        F.min("slot").alias("slot"), is_new.alias("is_new")
    )
    cutoff_metrics = [
        struct(
            lit(cutoff).alias("k"),
            count_if(col("slot") <= cutoff).alias("shown"),
            count_if((col("slot") <= cutoff) & col("is_new")).alias("hits"),
            count_if("is_new").alias("new_links"),
        )
        for cutoff in range(1, k + 1)
    ]
    return (
        pairs.agg(array(*cutoff_metrics).alias("cutoffs"))
        .select(inline("cutoffs"))
        .withColumns(
            {
                "precision_at_k": try_divide("hits", "shown"),
                "recall_at_k": try_divide("hits", "new_links"),
            }
        )
    )
