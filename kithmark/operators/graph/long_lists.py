"""Compute exact top-k candidates from lists that are too long to expand into pairs.

A list of a million users produces half a trillion pairs, almost none of which can rank in a top ten.
Users who appear in exactly the same long lists form a *cohort*. Those lists give every member the
same score with any other user, so scores are computed between cohorts, and each cohort needs only
one ranked shortlist. A pair in a user's top ``k`` falls into one of three cases:

1. It shares no long list. Its score from the short lists is already exact.
2. It shares both long and short lists. The short lists generate the pair, and the cohort score is added.
3. It shares only long lists. The candidate must be among the first ``k`` non-friends in the shortlist,
   because every higher-ranked candidate scores at least as much.

The cost is quadratic in the number of cohorts per list rather than the number of users. If overlapping
long lists leave most users in singleton cohorts, :func:`choose_expansion_threshold` falls back to
pairwise expansion.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    md5,
    sequence,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from kithmark.functions.ids import sorted_ids
from kithmark.operators.graph.lists import links, pair_count
from kithmark.operators.graph.ranking import ranking_order, rank_candidates
from kithmark.plans.ordering import with_row_number, top_k_per_group
from kithmark.plans.partitioning import tiled_join
from kithmark.plans.scratch import Saved, materialize, save

_PAIR = ["user_id", "candidate_id"]

# Approximate cost of building cohorts, relative to expanding one maximum-length short list.
_COHORT_SETUP_COST = 16
# Approximate cost of scoring one cohort pair, relative to counting one user pair.
_COHORT_PAIR_COST = 16
# Shortlists up to this depth are truncated within each task, before any sort or write.
_SHALLOW = 128


def choose_expansion_threshold(lists: DataFrame, long_list: int) -> int:
    """Return the length up to which expanding the weighted lists is cheaper than cohort scoring.

    Long lists are bucketed by length in powers of two. The threshold starts at ``long_list`` and rises
    one bucket at a time while expanding that bucket is cheaper than scoring the cohorts of all
    remaining long lists.
    """
    length = size("friends")
    by_magnitude = lists.filter(length > long_list).groupBy(floor(log2(length)))
    buckets = sorted(
        row[1:]
        for row in by_magnitude.agg(F.max(length), F.sum(F.pow(length, 2))).collect()
    )
    if (
        buckets
        and sum(cost for _, cost in buckets) <= _COHORT_SETUP_COST * long_list**2
    ):
        return buckets[-1][0]
    for max_length, cost in buckets:
        if cost > _COHORT_PAIR_COST * _count_cohort_pairs(lists, long_list):
            break
        long_list = max_length
    return long_list


@dataclass(frozen=True)
class Cohorts:
    """Users in long lists, grouped by identical list membership."""

    lists: DataFrame
    memberships: DataFrame
    members: Saved
    wanted: Saved
    """The target members to generate candidates for."""

    @classmethod
    def find(
        cls, lists: DataFrame, users: DataFrame | None, long_list: int
    ) -> "Cohorts":
        """Build cohorts from the weighted lists with more than ``long_list`` entries."""
        memberships = materialize(_memberships(lists, long_list))
        members = save(_assign_cohorts(memberships))
        targets = (
            members
            if users is None
            else save(members.rows.join(users, "user_id", "left_semi"))
        )
        return cls(lists, memberships, members, targets)

    @property
    def users(self) -> DataFrame:
        """The ``user_id`` of every target member."""
        return self.wanted.for_join().select("user_id")

    def contenders(self, short_list_scores: DataFrame, k: int) -> DataFrame:
        """Return scored candidates for the target members, given all their short-list scores.

        The result includes each user's top ``k`` candidates with their exact ``score``.
        """
        members = self.members.rows
        targets = self.wanted.rows
        candidates = self.members.for_join().selectExpr(
            "user_id AS candidate_id", "cohort AS other"
        )
        scores = materialize(_cohort_scores(self.memberships, members, targets))
        friends = materialize(
            links(self.lists)
            .toDF(*_PAIR)
            .join(self.users, "user_id", "left_semi")
            .join(candidates, "candidate_id", "left_semi")
            .distinct()
        )
        is_self = col("user_id") == col("candidate_id")
        long_list_score = coalesce(when(is_self, col("own")), "shared", lit(0))
        totals = (
            short_list_scores.join(self.wanted.for_join(), "user_id")
            .join(candidates, "candidate_id", "left")
            .join(scores, ["cohort", "other"], "left")
            .select(*_PAIR, (col("score") + long_list_score).alias("score"))
        )
        self_pairs = targets.filter(col("own") > 0).select("user_id", "user_id", "own")
        long_only = (
            _shortlist_candidates(targets, members, friends, scores, k)
            .filter(~is_self)
            .union(self_pairs)
        )
        combined = (
            rank_candidates(totals, k, "score")
            .drop("slot")
            .union(long_only.join(friends, _PAIR, "left_anti"))
        )
        return combined.groupBy(*_PAIR).agg(F.max("score").alias("score"))


def _memberships(lists: DataFrame, long_list: int) -> DataFrame:
    """Count each user's occurrences (``times``) per long list. Duplicate lists are merged by summing weights."""
    return (
        lists.filter(size("friends") > long_list)
        .groupBy("friends")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("list_id", unhex(md5(to_json("friends"))))
        .select("list_id", "weight", explode("friends").alias("user_id"))
        .groupBy("list_id", "weight", "user_id")
        .agg(count("*").alias("times"))
    )


def _assign_cohorts(memberships: DataFrame) -> DataFrame:
    """Assign each user a ``cohort`` and compute their self-pair score (``own``) from duplicate entries.

    The cohort is a 128-bit fingerprint of the user's memberships, which avoids collecting them.
    """
    fingerprint = struct(
        bit_xor(xxhash64("list_id", "times")).alias("high"),
        bit_xor(xxhash64("times", "list_id")).alias("low"),
    )
    return memberships.groupBy("user_id").agg(
        fingerprint.alias("cohort"),
        F.sum(col("weight") * pair_count(col("times"))).alias("own"),
    )


def _count_cohort_pairs(lists: DataFrame, long_list: int) -> float:
    """Return the sum of squared cohort counts over all long lists."""
    memberships = materialize(_memberships(lists, long_list))
    cohorts = (
        memberships.join(_assign_cohorts(memberships), "user_id")
        .select("list_id", "cohort")
        .distinct()
    )
    return cohorts.groupBy("list_id").count().agg(F.sum(F.pow("count", 2))).first()[0]


def _cohort_scores(
    memberships: DataFrame, members: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute the ``shared`` score between a user in ``cohort`` and any different user in ``other``."""
    cohort_memberships = materialize(
        memberships.join(members, "user_id")
        .select("list_id", "weight", "cohort", "times")
        .distinct()
    )
    other_memberships = cohort_memberships.selectExpr(
        "list_id", "cohort AS other", "times AS other_times"
    )
    return (
        tiled_join(
            cohort_memberships.join(targets, "cohort", "left_semi"),
            other_memberships,
            ["list_id"],
        )
        .groupBy("cohort", "other")
        .agg(F.sum(col("weight") * col("times") * col("other_times")).alias("shared"))
    )


def _shortlist_candidates(
    targets: DataFrame,
    members: DataFrame,
    friends: DataFrame,
    cohort_scores: DataFrame,
    k: int,
) -> DataFrame:
    """Return enough of each user's cohort shortlist to leave ``k`` candidates after excluding friends."""
    depths = materialize(
        targets.join(friends.groupBy("user_id").count(), "user_id", "left").select(
            "user_id", "cohort", (coalesce("count", lit(0)) + k + 1).alias("depth")
        )
    )
    is_deep = col("depth") > _SHALLOW
    max_depths = save(
        depths.groupBy("cohort").agg(F.max("depth").alias("depth")),
        is_deep,
        depth=F.max("depth"),
    )
    # A cohort is a subset of one list, so its array of member IDs is no larger than one input row.
    member_ids = members.groupBy(col("cohort").alias("other")).agg(
        sorted_ids(members, "user_id").alias("roster")
    )
    top_ids = F.slice("roster", 1, least("depth", size("roster")).cast("int"))
    candidates = (
        cohort_scores.join(max_depths.for_join(), "cohort")
        .join(member_ids, "other")
        .select("cohort", "depth", "shared", explode(top_ids).alias("candidate_id"))
    )
    sort_order = ranking_order(candidates, "shared")
    limit = min(max_depths.measures["depth"] or 1, _SHALLOW)
    shortlists = top_k_per_group(
        candidates.filter(~is_deep), ["cohort"], sort_order, limit
    )
    if max_depths.count:
        shortlists = shortlists.union(
            with_row_number(candidates.filter(is_deep), sort_order, by=["cohort"])
        )
    shortlists = materialize(shortlists.filter("slot <= depth").drop("depth"))
    user_ranks = depths.select(
        "user_id", "cohort", explode(sequence(lit(1), "depth")).alias("slot")
    )
    return user_ranks.join(shortlists, ["cohort", "slot"]).select(
        *_PAIR, col("shared").alias("score")
    )
