"""Extract users, edges and friendships from a table of friend lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    shiftright,
    size,
    stack,
    try_divide,
    when,
)

from kithmark.functions.ids import unordered_pair
from kithmark.plans.ordering import with_running_total


def clean_lists(df: DataFrame) -> DataFrame:
    """Select ``user_id`` and ``friends``, replacing null arrays with empty ones and dropping null elements."""
    field = df.schema["friends"]
    if not field.nullable and not field.dataType.containsNull:
        return df.select("user_id", "friends")
    return df.select(
        "user_id", coalesce(array_compact("friends"), array()).alias("friends")
    )


def owner_and_friends(owner_col: str = "user_id") -> Column:
    """Prepend the list owner's ID to the ``friends`` array."""
    return concat(array(owner_col), "friends")


def pair_count(length: Column) -> Column:
    """Return the number of unordered pairs among ``length`` elements."""
    return shiftright(length.cast("bigint") * (length - 1), 1)


def explode_friends(lists: DataFrame) -> DataFrame:
    """Explode friend lists into one (``user_id``, ``friend_id``) row per entry."""
    return lists.select("user_id", explode("friends").alias("friend_id"))


def links(lists: DataFrame) -> DataFrame:
    """Return (``user_id``, ``friend_id``) edges in both directions for every list entry."""
    return explode_friends(lists).select(
        stack(lit(2), "user_id", "friend_id", "friend_id", "user_id").alias(
            "user_id", "friend_id"
        )
    )


def mentioned_ids(lists: DataFrame) -> DataFrame:
    """Return one ``user_id`` row per occurrence of an ID as a list owner or entry."""
    return lists.select(explode(owner_and_friends()).alias("user_id"))


def all_users(lists: DataFrame) -> DataFrame:
    """Return every distinct ``user_id``, including users without friends and users without a list."""
    return mentioned_ids(lists).distinct()


def user_appearances(lists: DataFrame) -> DataFrame:
    """Count each user's own lists, outgoing entries (out-degree) and incoming entries (in-degree)."""
    exploded = lists.select(
        size("friends").alias("length"),
        posexplode(owner_and_friends()).alias("place", "user_id"),
    )
    is_owner = col("place") == 0
    return exploded.groupBy("user_id").agg(
        count_if(is_owner).alias("own_rows"),
        F.sum(when(is_owner, col("length")).otherwise(0)).alias("entries_out"),
        count_if(~is_owner).alias("entries_in"),
    )


def listed_pairs(lists: DataFrame) -> DataFrame:
    """Return each undirected edge with its ``entries`` count and ``a_lists_b`` and ``b_lists_a`` flags."""
    return (
        explode_friends(lists)
        .groupBy(*unordered_pair("user_id", "friend_id"))
        .agg(
            count("*").alias("entries"),
            bool_or(col("user_id") <= col("friend_id")).alias("a_lists_b"),
            bool_or(col("user_id") >= col("friend_id")).alias("b_lists_a"),
        )
    )


def existing_pairs(lists: DataFrame) -> DataFrame:
    """Return each undirected edge with its ``entries`` count and whether it is reciprocal (``both_sides``)."""
    return listed_pairs(lists).select(
        "user_a",
        "user_b",
        "entries",
        (col("a_lists_b") & col("b_lists_a")).alias("both_sides"),
    )


def friendships(lists: DataFrame) -> DataFrame:
    """Return the distinct unordered pairs in which either user lists the other, excluding self-loops."""
    return _entries_as_pairs(lists).distinct()


def friendship_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two graphs, returning each changed friendship with a ``status`` of added or removed."""
    tagged_pairs = (
        _entries_as_pairs(before)
        .withColumn("after", lit(False))
        .union(_entries_as_pairs(after).withColumn("after", lit(True)))
    )
    return (
        tagged_pairs.groupBy("user_a", "user_b")
        .agg(F.min("after").alias("only_after"), F.max("after").alias("after"))
        .filter(col("only_after") == col("after"))
        .select(
            "user_a",
            "user_b",
            when(col("after"), "added").otherwise("removed").alias("status"),
        )
    )


def length_distribution(lists: DataFrame) -> DataFrame:
    """Return list and pair counts by list length, with the share of all pairs from lists at least that long."""
    histogram = (
        lists.groupBy(size("friends").alias("list_length"))
        .agg(count("*").alias("list_count"))
        .withColumn("wedges", col("list_count") * pair_count(col("list_length")))
    )
    return with_running_total(histogram, col("wedges"), [desc("list_length")]).select(
        *histogram.columns, try_divide("running", "group_total").alias("tail_share")
    )


def _entries_as_pairs(lists: DataFrame) -> DataFrame:
    return (
        explode_friends(lists)
        .filter("user_id != friend_id")
        .select(*unordered_pair("user_id", "friend_id"))
    )
