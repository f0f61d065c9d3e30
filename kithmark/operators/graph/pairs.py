"""DataFrames with one row per pair of users who appear in the same friend list.

These results are inherently quadratic in the list lengths. Recommendations do not need them;
see :mod:`kithmark.operators.graph.recommend`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from kithmark.functions.ids import DEFAULT_SHARDS, pair_key, shard_id, unordered_pair
from kithmark.operators.graph.lists import (
    all_users,
    clean_lists,
    explode_friends,
    owner_and_friends,
    pair_count,
)
from kithmark.plans.partitioning import (
    ROWS_PER_TASK,
    find_skewed_keys,
    estimate_task_count,
    tiled_join,
)
from kithmark.plans.scratch import materialize

TILE_SIZE = 512
COLLECT_LIST_LIMIT = 1_000_000

_MAX_BLOCKS_WITHOUT_SHUFFLE = 8

# A user's load is their partner count plus this cost per friend, since each partner is looked up in the friend array.
_FRIEND_LOAD = 256

# Sentinel that replaces the mutual friend id in evidence files when the two users are direct friends.
FRIENDSHIP_MARKER = -1


def wedges(lists: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Return ``user_a`` and ``user_b`` for each pair of positions in a list, with the list owner as ``via``."""
    partner_arrays = _expand_partners(lists, *_estimate_workload(lists), tile)
    return partner_arrays.select("user_a", explode("partners").alias("user_b"), "via")


def pair_markers(lists: DataFrame) -> DataFrame:
    """Return ``pair_key`` and ``marker``, which is -1 for a list entry and the list owner for a wedge."""
    marker = lit(FRIENDSHIP_MARKER).cast(lists.schema["user_id"].dataType)
    direct = explode_friends(lists).select(pair_key("user_id", "friend_id"), marker)
    return direct.union(wedges(lists).select(pair_key(), "via")).toDF(
        "pair_key", "marker"
    )


def aggregate_pair_counts(
    lists: DataFrame, collect_limit: int = COLLECT_LIST_LIMIT
) -> DataFrame:
    """Return ``mutual_count`` and ``entries`` for every pair where either is nonzero.

    Counts are additive across lists. Computing both together avoids joining all pairs with all
    friendships. Instead of shuffling individual pairs, each user's higher-id partners are shuffled
    as arrays and counted by sorting. Users whose load exceeds ``collect_limit`` are aggregated by
    pair across all tasks instead.
    """
    lists = clean_lists(lists)
    num_tasks, max_length = _estimate_workload(lists)
    mutual = _expand_partners(lists, num_tasks, max_length, TILE_SIZE).select(
        "user_a", "partners", array().alias("known")
    )
    direct = explode_friends(lists).select(*unordered_pair("user_id", "friend_id"))
    partner_arrays = mutual.union(direct.select("user_a", array(), array("user_b")))
    skewed_keys = find_skewed_keys(
        _estimate_user_loads(lists), ["user_a"], collect_limit, weight=col("load")
    )
    if skewed_keys is None:
        return _count_by_sorting(partner_arrays, num_tasks)
    non_skewed = _count_by_sorting(
        partner_arrays.join(skewed_keys, "user_a", "left_anti"), num_tasks
    )
    return non_skewed.union(
        _count_by_pair(partner_arrays.join(skewed_keys, "user_a", "left_semi"))
    )


def mutual_counts(lists: DataFrame) -> DataFrame:
    """Return ``mutual_count`` and an ``already_friends`` flag for every pair with a mutual friend."""
    pair_counts = aggregate_pair_counts(lists).filter(col("mutual_count") > 0)
    return pair_counts.withColumn("already_friends", col("entries") > 0).drop("entries")


def exclude_friends(pair_counts: DataFrame) -> DataFrame:
    """Filter the output of :func:`aggregate_pair_counts` to pairs where neither user lists the other."""
    return pair_counts.filter(col("entries") == 0).drop("entries")


def candidate_pairs(lists: DataFrame) -> DataFrame:
    """Return the ``mutual_count`` of every pair of non-friends with a mutual friend."""
    return exclude_friends(aggregate_pair_counts(lists))


def latest_counts(pairs: DataFrame) -> DataFrame:
    """Deduplicate unordered pairs, keeping the ``mutual_count`` with the highest ``line_id``."""
    return pairs.groupBy(*unordered_pair("user_a", "user_b")).agg(
        max_by("mutual_count", "line_id").alias("mutual_count"),
        F.max("line_id").alias("line_id"),
    )


def to_directed_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each pair into a (user, candidate) row per direction. A self-pair yields one row."""
    directed = pairs.selectExpr(
        "stack(2, user_a, user_b, false, user_b, user_a, true) AS (user_id, candidate_id, mirrored)",
        "mutual_count",
    )
    return directed.filter("NOT mirrored OR user_id != candidate_id").drop("mirrored")


def assign_shards(pairs: DataFrame, num_shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Return ``pair_key``, ``shard`` and ``mutual_count`` for each pair."""
    keyed = pairs.withColumn("pair_key", pair_key())
    return keyed.select(
        "pair_key", shard_id("pair_key", num_shards).alias("shard"), "mutual_count"
    )


def shard_sizes(pairs: DataFrame, num_shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Compute ``pairs`` and ``size_bytes`` for each export shard, including empty shards."""
    line_bytes = (
        octet_length("pair_key") + octet_length(col("mutual_count").cast("string")) + 2
    )
    lines = assign_shards(pairs, num_shards).select(
        "shard", lit(1).alias("pairs"), line_bytes.alias("size_bytes")
    )
    empty_shards = pairs.sparkSession.range(num_shards, numPartitions=1).selectExpr(
        "int(id)", "0", "0"
    )
    return (
        lines.union(empty_shards)
        .groupBy("shard")
        .agg(F.sum("pairs").alias("pairs"), F.sum("size_bytes").alias("size_bytes"))
    )


def workload_profile(lists: DataFrame) -> DataFrame:
    """Return a single row of metrics on graph size and pair-counting workload."""
    length = size("friends")
    row_stats = lists.agg(
        count("*").alias("input_rows"),
        F.sum(length + pair_count(length)).alias("evidence_rows"),
    )
    user_stats = all_users(lists).agg(count("*").alias("user_count"))
    candidate_stats = (
        to_directed_pairs(candidate_pairs(lists))
        .groupBy("user_id")
        .agg(count_if(col("user_id") <= col("candidate_id")).alias("pairs"))
        .agg(
            F.sum("pairs").alias("candidate_pairs"),
            count("*").alias("users_with_candidates"),
        )
    )
    metrics = row_stats.unionByName(user_stats, True).unionByName(candidate_stats, True)
    return metrics.agg(
        *(coalesce(F.max(name), lit(0)).alias(name) for name in metrics.columns)
    )


def _estimate_workload(lists: DataFrame) -> tuple[int, int]:
    """Return the estimated task count for expanding all pairs, and the maximum list length."""
    total, max_length = lists.agg(
        F.sum(pair_count(size("friends")).cast("double")), F.max(size("friends"))
    ).first()
    return estimate_task_count(lists.sparkSession, total or 0), max_length or 0


def _expand_partners(
    lists: DataFrame, num_tasks: int, max_length: int, tile: int
) -> DataFrame:
    """Return each item in the sorted list of ``via`` as ``user_a``, with the items after it as ``partners``.

    Each list is split into blocks of ``tile`` items, and the block pairs are shuffled to spread
    its expansion evenly across tasks. Blocks of a very long list are shuffled before pairing,
    because generating all of its block pairs would overload the task that reads it.
    """
    length = size("friends")
    first = col("first")
    second = col("second")
    sorted_df = lists.filter(length > 1).select(
        col("user_id").alias("via"), sort_array("friends").alias("friends")
    )
    is_very_long = length > _MAX_BLOCKS_WITHOUT_SHUFFLE * tile
    has_very_long = max_length > _MAX_BLOCKS_WITHOUT_SHUFFLE * tile
    tiles = (
        (sorted_df.filter(~is_very_long) if has_very_long else sorted_df)
        .withColumn("first", explode(sequence(lit(1), length, lit(tile))))
        .withColumn("second", explode(sequence(first, length, lit(tile))))
        .select(
            "via",
            F.slice("friends", first, tile).alias("heads"),
            when(second > first, F.slice("friends", second, tile)).alias("tails"),
        )
        .repartition(num_tasks)
    )
    if has_very_long:
        tiles = tiles.union(
            _tiles_of_shuffled_blocks(sorted_df.filter(is_very_long), tile)
        )
    partners = coalesce("tails", F.slice("heads", col("place") + 2, tile))
    exploded = tiles.select("*", posexplode("heads").alias("place", "user_a"))
    return exploded.select("user_a", partners.alias("partners"), "via")


def _tiles_of_shuffled_blocks(sorted_df: DataFrame, tile: int) -> DataFrame:
    blocks = materialize(
        sorted_df.withColumn("list_id", monotonically_increasing_id())
        .withColumn("first", explode(sequence(lit(1), size("friends"), lit(tile))))
        .select(
            "list_id",
            "via",
            "first",
            F.slice("friends", col("first"), tile).alias("heads"),
        )
    )
    right = blocks.selectExpr("list_id", "first AS second", "heads AS tails")
    paired = tiled_join(
        blocks,
        right,
        ["list_id"],
        tile=4,
        matches_per_task=max(1, 2 * ROWS_PER_TASK // tile**2),
    )
    return paired.filter("first <= second").selectExpr(
        "via", "heads", "if(second > first, tails, NULL)"
    )


def _estimate_user_loads(lists: DataFrame) -> DataFrame:
    """Return an upper bound on the ``load`` that each list contributes to each of its users."""
    length = col("length")
    exploded = lists.select(
        size("friends").cast("bigint").alias("length"),
        posexplode(owner_and_friends()).alias("place", "user_a"),
    )
    load = when(col("place") == 0, length * _FRIEND_LOAD).otherwise(
        length + _FRIEND_LOAD
    )
    return exploded.select("user_a", load.alias("load"))


def _count_by_sorting(partner_arrays: DataFrame, num_tasks: int) -> DataFrame:
    """Count pairs as runs of equal ids in a sorted array of each user's partners and friends."""
    partners, friends = (flatten(collect_list(name)) for name in ("partners", "known"))
    by_user = partner_arrays.repartition(num_tasks, "user_a").groupBy("user_a")
    collected = by_user.agg(
        sort_array(concat(partners, friends)).alias("ids"), friends.alias("known")
    )
    positions = sequence(lit(0), size("ids"))
    bounds = F.filter(
        positions, lambda pos: ~get("ids", pos).eqNullSafe(get("ids", pos - 1))
    )
    # A non-outer explode would make Spark recompute the run boundaries for its non-empty check.
    runs = collected.withColumn("bounds", bounds).select(
        "*", posexplode_outer("bounds").alias("run", "start")
    )
    user_b = get("ids", "start")
    run_length = get("bounds", col("run") + 1) - col("start")
    friend_occurrences = size("known") - size(array_remove("known", user_b))
    entries = (
        when(array_contains("known", user_b), friend_occurrences)
        .otherwise(0)
        .cast("bigint")
    )
    counts = struct(
        user_b.alias("user_b"),
        (run_length - entries).alias("mutual_count"),
        entries.alias("entries"),
    )
    # Project through a generator so that downstream expressions cannot make Spark copy the arrays into every row.
    return runs.filter(col("start") < size("ids")).select(
        "user_a", inline(array(counts))
    )


def _count_by_pair(partner_arrays: DataFrame) -> DataFrame:
    is_entry = col("place") < col("known")
    exploded_ids = posexplode(concat("known", "partners")).alias("place", "user_b")
    return (
        partner_arrays.select("user_a", size("known").alias("known"), exploded_ids)
        .groupBy("user_a", "user_b")
        .agg(
            count_if(~is_entry).alias("mutual_count"),
            count_if(is_entry).alias("entries"),
        )
    )
