"""Score each user's partners in short friend lists with a single shuffle.

Instead of shuffling one row per pair, each list is replicated as an array to every user in it.
This colocates all of a user's data in one partition, so counting partners, excluding friends and
selecting the top candidates need no further exchange. Skewed users that would overload a task are
handled separately, with their partners distributed across all tasks.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from kithmark.operators.graph.lists import owner_and_friends
from kithmark.operators.graph.long_lists import choose_expansion_threshold
from kithmark.plans.partitioning import ROWS_PER_TASK, estimate_task_count
from kithmark.plans.scratch import save

# Each list slice is limited to 1/N of a task's workload, so that slices can be distributed evenly.
_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class SkewLimits:
    """Thresholds that trigger skew handling. They affect the query plan but never the results."""

    long_list: int = 2048
    """Lists longer than this are not expanded into pairs, unless expanding them is cheaper."""
    rows_per_task: int = ROWS_PER_TASK
    """Target number of partners per task; a user with more is distributed across all tasks."""


def chunk_lists(lists: DataFrame, chunk_size: Column) -> DataFrame:
    """Split each non-empty list into rows of at most ``chunk_size`` items."""
    length = size("friends")
    return (
        lists.filter(length > 0)
        .withColumn("_start", explode(sequence(lit(1), length, chunk_size)))
        .withColumn("friends", F.slice("friends", col("_start"), chunk_size))
        .drop("_start")
    )


@dataclass(frozen=True)
class Deliveries:
    """Friend lists prepared for replication to their users, with precomputed workload statistics."""

    pieces: DataFrame
    users: DataFrame | None
    overloaded: DataFrame | None
    tasks: int
    long_list: int
    """Length threshold above which a list is considered long and is not expanded."""
    reach_long_list: bool
    """Whether any of the users is in a long list. Scores omit the contribution of such lists."""

    @classmethod
    def measure(
        cls, lists: DataFrame, users: DataFrame | None, limits: SkewLimits
    ) -> "Deliveries":
        """Prepare lists with a ``weight`` column for scoring ``users``, or all users if it is None."""
        is_long = size("friends") > limits.long_list
        # A single-item list adds nothing to the scores but still records the friendship.
        chunks = chunk_lists(
            lists.withColumn("is_long", is_long),
            when(is_long, 1).otherwise(limits.long_list),
        )
        chunks = _replicate_by_slice(chunks, limits.rows_per_task)
        by_user = _emit_partners(chunks, users).groupBy("user_id")
        loads = by_user.agg(
            F.sum("load").alias("load"), F.max("is_long").alias("is_long")
        )
        is_skewed = col("load") > limits.rows_per_task
        total_load, has_skew, has_long_list = loads.agg(
            F.sum("load"), F.max(is_skewed), F.max("is_long")
        ).first()
        if (
            has_long_list
            and (threshold := choose_expansion_threshold(lists, limits.long_list))
            > limits.long_list
        ):
            return cls.measure(lists, users, replace(limits, long_list=threshold))
        num_tasks = estimate_task_count(
            lists.sparkSession, total_load or 0, limits.rows_per_task
        )
        if (total_load or 0) > limits.rows_per_task:
            chunks = chunks.repartition(num_tasks)
        skewed_keys = (
            save(loads.filter(is_skewed).select("user_id")).for_join()
            if has_skew
            else None
        )
        return cls(
            chunks, users, skewed_keys, num_tasks, limits.long_list, bool(has_long_list)
        )

    def scores(
        self,
        top_k: int | None = None,
        only: DataFrame | None = None,
        without: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``user_id``, ``candidate_id`` and ``score``, the total weight of short lists shared by non-friends.

        Pass ``top_k`` when all weights are 1 and only each user's top candidates are needed, to prune
        most other partners early. ``only`` and ``without`` are DataFrames of users to include and exclude.
        """
        partner_arrays = _emit_partners(
            self.pieces, self.users if only is None else only
        )
        if without is not None:
            partner_arrays = partner_arrays.join(without, "user_id", "left_anti")
        non_skewed = (
            partner_arrays
            if self.overloaded is None
            else partner_arrays.join(self.overloaded, "user_id", "left_anti")
        )
        by_user = non_skewed.repartition(self.tasks, "user_id")
        scores = (
            _count_top_k_candidates(by_user, top_k) if top_k else _sum_weights(by_user)
        )
        if self.overloaded is None:
            return scores
        return scores.union(
            _sum_weights(partner_arrays.join(self.overloaded, "user_id", "left_semi"))
        )


def _replicate_by_slice(lists: DataFrame, rows_per_task: int) -> DataFrame:
    """Replicate each list once per slice of ``share`` positions starting at ``first``. Position 0 is the owner."""
    length = size("friends")
    with_slice_size = lists.withColumn(
        "share", ceil(rows_per_task / _SLICES_PER_TASK / length).cast("int")
    )
    return with_slice_size.withColumn(
        "first", explode_outer(sequence(lit(0), length, "share"))
    )


def _emit_partners(lists: DataFrame, users: DataFrame | None) -> DataFrame:
    """Emit a row per user in each list slice, with their ``partners`` and existing friends (``known``)."""
    slice_users = F.slice(owner_and_friends("owner"), col("first") + 1, col("share"))
    exploded = (
        lists.withColumnRenamed("user_id", "owner")
        .select("*", posexplode(slice_users).alias("place", "user_id"))
        .withColumn("place", col("first") + col("place"))
    )
    if users is not None:
        exploded = exploded.join(users, "user_id", "left_semi")
    pos, length = col("place"), size("friends")
    # Two positions holding the same user form a single pair, so count it only at the earlier position.
    preceding = array_remove(F.slice("friends", 1, pos - 1), col("user_id"))
    partners = concat(preceding, F.slice("friends", pos + 1, length))
    return exploded.select(
        "user_id",
        when(pos == 0, array()).otherwise(partners).alias("partners"),
        when(pos == 0, col("friends")).otherwise(array("owner")).alias("known"),
        length.alias("load"),
        "weight",
        "is_long",
    )


def _sum_weights(partner_arrays: DataFrame) -> DataFrame:
    """Sum the list weights for each partner who is not already a friend."""
    occurrences = partner_arrays.select(
        "user_id",
        "weight",
        size("known").alias("known"),
        posexplode(concat("known", "partners")).alias("place", "candidate_id"),
    )
    return _score_excluding_known(occurrences, F.sum("weight"))


def _count_top_k_candidates(partner_arrays: DataFrame, k: int) -> DataFrame:
    """Return counts for partners that appear more than once and for the ``k`` smallest candidate ids.

    Most partners appear once and ties go to the smaller id, so no other partner can be in the top k.
    Finding duplicates in a sorted array is about twice as fast as aggregating every partner.
    """
    collected = partner_arrays.groupBy("user_id").agg(
        sort_array(flatten(collect_list("partners"))).alias("partners"),
        flatten(collect_list("known")).alias("known"),
    )
    # A short prefix almost always contains the smallest ids, which avoids hashing the rest of the array.
    prefix = array_except(F.slice("partners", 1, 2 * (size("known") + k)), "known")
    smallest_ids = F.slice(
        when(size(prefix) >= k, prefix).otherwise(array_except("partners", "known")),
        1,
        k,
    )
    with_smallest_ids = collected.select(
        "user_id",
        "partners",
        size("known").alias("known"),
        concat("known", smallest_ids).alias("front"),
    )
    occurrences = with_smallest_ids.select(
        "user_id",
        "partners",
        "known",
        size("front").alias("front"),
        posexplode(concat("front", "partners")).alias("place", "candidate_id"),
    )
    in_front = col("place") < col("front")
    is_duplicate = col("candidate_id") == get(
        "partners", col("place") - col("front") - 1
    )
    return _score_excluding_known(
        occurrences.filter(in_front | is_duplicate), count_if(~in_front) + 1
    )


def _score_excluding_known(occurrences: DataFrame, score: Column) -> DataFrame:
    """Aggregate a score per pair, excluding existing friends (ids in the first ``known`` positions)."""
    return (
        occurrences.groupBy("user_id", "candidate_id")
        .agg(score.alias("score"), F.max(col("place") < col("known")).alias("is_known"))
        .filter(~col("is_known"))
        .drop("is_known")
    )
