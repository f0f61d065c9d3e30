"""Tests comparing recommendations with brute-force results on every code path."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct, when

from kithmark.operators.graph import long_lists
from kithmark.operators.graph.long_lists import choose_expansion_threshold
from kithmark.operators.graph.pairs import (
    candidate_pairs,
    aggregate_pair_counts,
    shard_sizes,
    wedges,
    workload_profile,
)
from kithmark.operators.graph.partners import Deliveries, SkewLimits
from kithmark.operators.graph.recommend import (
    approximate_candidates,
    recommend,
    top_candidates,
    weighted_candidates,
)
from tests.support import brute_force
from tests.support.comparing import assert_same_rows
from tests.support.odd_tables import FRIEND_LISTS
from tests.support.tables import create_friend_lists_df

VALID_GRAPH = [
    (1, [2, 3, 10]),
    (2, [1, 3, 4]),
    (3, [1, 2, 4, 9]),
    (4, [2, 3]),
    (7, []),
    (9, [3]),
    (10, [1]),
]

LIMITS_BY_CODE_PATH = {
    "plain": SkewLimits(),
    "long lists": SkewLimits(long_list=8),
    "overloaded users": SkewLimits(rows_per_task=130),
    "both": SkewLimits(long_list=3, rows_per_task=50),
}


@pytest.fixture
def with_cohorts(monkeypatch):
    """Force the cohort strategy regardless of cost, with some shortlists exceeding the shallow threshold."""
    monkeypatch.setattr(long_lists, "_COHORT_PAIR_COST", 0)
    monkeypatch.setattr(long_lists, "_SHALLOW", 12)


def test_ranks_by_descending_count_then_ascending_id(spark):
    expected = [
        (1, [4, 9]),
        (2, [9, 10]),
        (3, [10]),
        (4, [1, 9]),
        (7, []),
        (9, [1, 2, 4]),
        (10, [2, 3]),
    ]
    assert_same_rows(recommend(create_friend_lists_df(spark, VALID_GRAPH)), expected)


def test_ties_are_truncated_at_k(spark):
    actual = dict(
        recommend(create_friend_lists_df(spark, [(0, list(range(1, 14)))])).collect()
    )
    assert (actual[0], actual[1], actual[13]) == (
        [],
        list(range(2, 12)),
        list(range(1, 11)),
    )


@pytest.mark.parametrize("seed, path", list(enumerate(LIMITS_BY_CODE_PATH)))
def test_top_candidates_match_brute_force(spark, with_cohorts, seed, path):
    rows = brute_force.generate_random_friend_lists(seed)
    result = top_candidates(
        create_friend_lists_df(spark, rows), k=4, limits=LIMITS_BY_CODE_PATH[path]
    )
    assert_same_rows(result, brute_force.get_top_candidates(rows, k=4))


def test_long_lists_match_brute_force_with_shuffle_joins(
    spark, with_cohorts, as_on_a_cluster
):
    result = top_candidates(
        create_friend_lists_df(spark, FRIEND_LISTS), limits=SkewLimits(long_list=2)
    )
    assert_same_rows(result, brute_force.get_top_candidates(FRIEND_LISTS))


@pytest.mark.parametrize("copies, apart", [(1, False), (20, True)])
def test_long_lists_are_processed_separately_only_when_cheaper(spark, copies, apart):
    rows = [*VALID_GRAPH, *[(0, list(range(1, 12)))] * copies]
    limits = SkewLimits(long_list=8)
    lists_df = create_friend_lists_df(spark, rows)
    assert (
        Deliveries.measure(
            lists_df.withColumn("weight", lit(1)), None, limits
        ).reach_long_list
        == apart
    )
    assert_same_rows(
        top_candidates(lists_df, limits=limits), brute_force.get_top_candidates(rows)
    )


def test_overlapping_long_lists_are_expanded_and_only_longest_uses_cohorts(spark):
    rng = random.Random(2)
    overlapping_rows = [(-n, rng.sample(range(1, 90), 30)) for n in range(17)]
    for rows in (overlapping_rows, [*overlapping_rows, (-99, list(range(1, 700)))]):
        lists_df = create_friend_lists_df(spark, rows)
        assert (
            choose_expansion_threshold(lists_df.withColumn("weight", lit(1)), 20) == 30
        )
        result = top_candidates(
            lists_df, limits=SkewLimits(long_list=20, rows_per_task=2_000)
        )
        assert_same_rows(result, brute_force.get_top_candidates(rows))


def test_smallest_candidate_ids_are_found_despite_many_duplicates(spark):
    rows = [
        *[(100, [1, 2])] * 40,
        (1, [2]),
        *((user, [1, *[2] * 9]) for user in range(50, 60)),
        (101, [1, 7, 8, 9]),
    ]
    assert_same_rows(
        top_candidates(create_friend_lists_df(spark, rows), k=2),
        brute_force.get_top_candidates(rows, k=2),
    )


def test_top_k_is_complete_when_long_list_starts_with_existing_friends(
    spark, with_cohorts
):
    rows = [
        (0, list(range(1, 40))),
        (39, list(range(1, 30))),
        *((user, [20]) for user in range(1, 19)),
    ]
    result = top_candidates(
        create_friend_lists_df(spark, rows), k=3, limits=SkewLimits(long_list=5)
    )
    assert_same_rows(result, brute_force.get_top_candidates(rows, k=3))


@pytest.mark.parametrize("path", ["plain", "both"])
def test_user_subset_matches_filtered_full_run(spark, with_cohorts, path):
    rows = brute_force.generate_random_friend_lists(11)
    user_ids = [3, 7, 20, 1000]
    users_df = spark.createDataFrame([(user,) for user in user_ids], "user_id bigint")
    result = top_candidates(
        create_friend_lists_df(spark, rows),
        users=users_df,
        limits=LIMITS_BY_CODE_PATH[path],
    )
    assert_same_rows(
        result,
        [row for row in brute_force.get_top_candidates(rows) if row[0] in user_ids],
    )


@pytest.mark.parametrize("path", ["plain", "both"])
def test_weighted_candidates_are_exact_and_symmetric(spark, with_cohorts, path):
    rows = brute_force.generate_random_friend_lists(12)
    actual = weighted_candidates(
        create_friend_lists_df(spark, rows), limits=LIMITS_BY_CODE_PATH[path]
    ).collect()
    assert_same_rows(actual, brute_force.get_top_candidates(rows, weighted=True))
    scores = {(row.user_id, row.candidate_id): row.score for row in actual}
    assert all(
        scores.get((user_b, user_a), score) == score
        for (user_a, user_b), score in scores.items()
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-2, 9), st.none() | st.lists(st.none() | st.integers(-2, 9))
        ),
        min_size=3,
    )
)
def test_recommendations_match_brute_force_on_arbitrary_graphs(spark, rows):
    assert_same_rows(
        recommend(create_friend_lists_df(spark, rows), k=3),
        brute_force.compute_recommendations(rows, k=3),
    )


def test_list_with_100k_friends_is_not_expanded(spark):
    supernode_df = spark.range(1).selectExpr(
        "0L AS user_id", "sequence(1L, 100000L) AS friends"
    )
    result = top_candidates(
        supernode_df.union(
            create_friend_lists_df(spark, [(-1, [70_000, 99_999]), (2, [70_000])])
        ),
        k=3,
    )
    user_rows_agg = collect_list(
        when(col("user_id") == 70_000, struct(*result.columns))
    )
    actual = result.agg(F.count("*"), user_rows_agg).first()
    assert actual[0] == 300_000
    assert_same_rows(
        actual[1], [(70_000, 1, 99_999, 2), (70_000, 2, 1, 1), (70_000, 3, 3, 1)]
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = (
        top_candidates(create_friend_lists_df(spark, VALID_GRAPH))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan and "Python" not in plan


def test_estimates_are_bounded_by_short_list_and_exact_counts(spark):
    rows = brute_force.generate_random_friend_lists(13)
    k = 3
    exact_counts = brute_force.compute_pair_scores(rows)
    lower_bounds = brute_force.compute_pair_scores(rows, longest=6)
    rankings = defaultdict(list)
    for user, _, candidate, estimate in sorted(
        approximate_candidates(
            create_friend_lists_df(spark, rows), k, chunk=6
        ).collect()
    ):
        pair = tuple(sorted((user, candidate)))
        assert max(lower_bounds[pair], 1) <= estimate <= exact_counts[pair]
        rankings[user].append((-estimate, candidate))
    assert all(
        sort_keys == sorted(sort_keys) and len(sort_keys) <= k
        for sort_keys in rankings.values()
    )
    for (user_a, user_b), count in lower_bounds.items():
        for user, other_user in ((user_a, user_b), (user_b, user_a)):
            if other_user not in (candidate for _, candidate in rankings[user]):
                assert len(rankings[user]) == k and rankings[user][-1] < (
                    -count,
                    other_user,
                )


def test_tiled_wedges_emit_each_position_pair_once(spark):
    rows = brute_force.drop_null_friends(brute_force.generate_random_friend_lists(14))
    expected = Counter(
        (*pair, user)
        for user, friends in rows
        for pair in combinations(sorted(friends), 2)
    )
    assert (
        Counter(
            map(tuple, wedges(create_friend_lists_df(spark, rows), tile=4).collect())
        )
        == expected
    )


@pytest.mark.parametrize(
    "gather_limit", [1_500, 10**6], ids=["popular users apart", "all by sorting"]
)
def test_pair_counts_include_wedges_and_direct_edges(
    spark, as_on_a_cluster, gather_limit
):
    rows = brute_force.drop_null_friends(brute_force.generate_random_friend_lists(15))
    mutual_counts = Counter(
        pair for _, friends in rows for pair in combinations(sorted(friends), 2)
    )
    edge_counts = Counter(
        tuple(sorted((user, friend))) for user, friends in rows for friend in friends
    )
    expected = [
        (*pair, mutual_counts[pair], edge_counts[pair])
        for pair in mutual_counts | edge_counts
    ]
    assert_same_rows(
        aggregate_pair_counts(create_friend_lists_df(spark, rows), gather_limit),
        expected,
    )


def test_workload_profile_and_shard_sizes_of_known_graph(spark):
    lists_df = create_friend_lists_df(spark, VALID_GRAPH)
    assert_same_rows(workload_profile(lists_df), [(7, 27, 7, 6, 6)])
    expected_sizes = [
        (0, 2, 13),
        (1, 0, 0),
        (2, 2, 12),
        (3, 0, 0),
        (4, 2, 13),
        (5, 0, 0),
    ]
    assert_same_rows(shard_sizes(candidate_pairs(lists_df)), expected_sizes)
