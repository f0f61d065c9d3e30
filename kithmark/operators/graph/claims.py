"""Validate the candidates reported by other runs against a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from kithmark.operators.graph.lists import links, owner_and_friends, pair_count
from kithmark.plans.partitioning import skew_aware_join, tiled_join
from kithmark.plans.scratch import materialize, save

_PAIR_COLUMNS = ["user_id", "candidate_id"]


def audit_claims(claims: DataFrame, lists: DataFrame) -> DataFrame:
    """Return each pair's ``claimed_count``, actual ``mutual_count`` and validation ``status``.

    The status is the first match among ``unknown_user``, ``already_friends``, ``no_mutual_friend``,
    ``ok`` and ``wrong_count``. A claimed count that overflows bigint becomes null and is treated as
    incorrect. To avoid expanding lists into pairs, each claim is joined to the lists of whichever
    user appears in fewer, and the other user is looked up in those lists.
    """
    indexed_lists = materialize(
        lists.withColumn("list_id", monotonically_increasing_id())
    )
    exploded = indexed_lists.select(
        "list_id", posexplode(owner_and_friends()).alias("place", "member")
    )
    memberships = materialize(
        exploded.groupBy("list_id", "member").agg(
            count_if(col("place") > 0).alias("times")
        )
    )
    list_counts = save(
        memberships.groupBy("member").agg(count_if(col("times") > 0).alias("lists"))
    )

    pairs = materialize(
        claims.select(
            *_PAIR_COLUMNS,
            col("mutual_count").try_cast("bigint").alias("claimed_count"),
        )
    )
    for id_col in _PAIR_COLUMNS:
        joined = skew_aware_join(
            pairs.withColumn("member", col(id_col)), list_counts, ["member"], "left"
        )
        pairs = joined.drop("member").withColumnRenamed("lists", f"{id_col}_lists")
    pairs = materialize(pairs)

    actual_count = coalesce("mutual_count", lit(0))
    status = (
        when(
            col("user_id_lists").isNull() | col("candidate_id_lists").isNull(),
            "unknown_user",
        )
        .when(col("friends"), "already_friends")
        .when(actual_count == 0, "no_mutual_friend")
        .when(actual_count == col("claimed_count"), "ok")
        .otherwise("wrong_count")
    )
    return (
        pairs.join(
            _mutual_counts(pairs, memberships.filter("times > 0")),
            _PAIR_COLUMNS,
            "left",
        )
        .join(
            links(lists)
            .toDF(*_PAIR_COLUMNS)
            .distinct()
            .withColumn("friends", lit(True)),
            _PAIR_COLUMNS,
            "left",
        )
        .select(
            *_PAIR_COLUMNS,
            "claimed_count",
            actual_count.alias("mutual_count"),
            status.alias("status"),
        )
    )


def _mutual_counts(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    lookups = pairs.filter("user_id_lists > 0 AND candidate_id_lists > 0").selectExpr(
        *_PAIR_COLUMNS,
        "if(user_id_lists <= candidate_id_lists, user_id, candidate_id) AS member",
        "if(user_id_lists <= candidate_id_lists, candidate_id, user_id) AS other",
    )
    count = col("times")
    num_pairs = when(col("member") == col("other"), pair_count(count)).otherwise(
        count * col("other_times")
    )
    return (
        tiled_join(lookups, memberships, ["member"])
        .join(memberships.toDF("list_id", "other", "other_times"), ["list_id", "other"])
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum(num_pairs).alias("mutual_count"))
    )
