"""Tests for queries on small synthetic tables, with expected results computed by hand or from their definitions."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import explode

from kithmark.cli import named_queries
from kithmark.operators.graph import evaluation, reports
from kithmark.operators.graph.recommend import top_candidates
from kithmark.operators.runs import statistics
from tests.support import brute_force
from tests.support.comparing import assert_same_rows
from tests.support.tables import create_df, create_friend_lists_df, write_tables

MIB, START = 2**20, datetime(2025, 3, 3)

# The graph has a triangle 1-2-3, a path 3-4-5 and an isolated user 6. The recommendations are 1: 4, 2: 4, 3: 5,
# 4: 1,2 and 5: 3,5. User 5 gets a self-recommendation because user 4 lists them twice.
FRIEND_LISTS = [
    (1, [2, 3]),
    (2, [1, 3]),
    (3, [1, 2, 4]),
    (4, [3, 5, 5]),
    (6, [None]),
    (6, None),
]
GRAPH = brute_force.build_undirected_graph(FRIEND_LISTS)

# Ten equal-duration Spark runs and one slow outlier on the small dataset, one on the medium, and three Linux runs.
RUNS = [
    *(("small", "spark", 1 + n % 3, 2.0, True) for n in range(10)),
    ("small", "spark", 1, 13.0, True),
    ("medium", "spark", 1, 23.0, True),
    ("small", "linux", 1, 0.0, False),
    ("small", "linux", 1, 1.0, True),
    ("small", "linux", 2, 5.0, None),
]

TABLES = {
    "friend_lists": FRIEND_LISTS,
    "friend_list_updates": [(1, 4, [2, 3, 9], START)],
    "adjacency_lines": [(1, "1\t2,3,6"), (2, "3\t2,4")],
    "report_requests": [
        (1, 7, 2),
        (2, 7, None),
        (3, 7, 1),
        (4, 8, 5),
        (5, 7, 2),
        (6, 8, 99),
    ],
    "corpus_lines": [
        (1, "a", "x y x"),
        (2, "a", None),
        (3, "b", "x\tz\xa0z"),
        (4, "c", ""),
    ],
    "documents": [
        (1, "x y\nx", "web"),
        (2, "x", "web"),
        (3, "y", None),
        (4, None, "web"),
    ],
    "run_logs": [
        *[(1, 1, "small", "spark", 1, 0, "EXECUTION_TIME: 2.5", START)] * 2,
        (2, 1, "small", "spark", 2, 137, "EXECUTION_TIME: 9", START),
        (3, 1, "small", "spark", 3, 0, "done", START),
        (4, 1, "small", "spark", 3, 137, None, START),
        (5, 2, "small", "linux", 1, None, "", START),
        (6, 2, "small", "linux", 2, 0, " \n", START),
    ],
    "run_records": [
        (n, 1, *run, START + timedelta(hours=2 * n))
        for n, run in enumerate(RUNS, start=1)
    ],
    "dataset_catalog": [("small", MIB), ("medium", 101 * MIB)],
}

PLANNED_RUNS = [
    (d, m, i)
    for d in ("small", "medium")
    for m in ("hadoop", "spark", "linux")
    for i in (1, 2, 3)
]
SUCCESSFUL_RUNS = {run[:3] for run in RUNS if run[4]}

# Run times in seconds for one method in a real benchmark campaign, and their published summary statistics.
RECORDED_SECONDS = """
    10.252177476882935 10.222060441970825 10.248512983322144 9.964076042175293 9.958396196365356 9.99790620803833
    10.169877767562866 10.158384323120117 10.07123613357544 9.9353666305542 10.079138040542603 10.16028094291687
    10.151059627532959 10.156206130981445 10.0122709274292 10.12671971321106 10.060412168502808 10.010989904403687
    9.977168560028076 9.960350513458252 9.825506687164307 9.810922622680664 10.022116661071777 9.896489381790161
    9.919250249862671 10.061579942703247 10.036011219024658
"""
RECORDED_SUMMARY = (
    10.046091388773036,
    10.036011219024658,
    0.11765947018436772,
    9.810922622680664,
    10.252177476882935,
)

# Recommendations recorded from a real graph; users 9990 and 9993 are known to have seven in common.
RECORDED_RECOMMENDATIONS = {
    9990: [13134, 13478, 13877, 34299, 34485, 34642, 37941],
    9992: [9987, 9989, 35667, 9991],
    9993: [9991, 13134, 13478, 13877, 34299, 34485, 34642, 37941],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def test_detects_tie_at_top_one_cutoff(spark):
    assert_same_rows(
        evaluation.ties_at_cutoff(
            top_candidates(create_friend_lists_df(spark, FRIEND_LISTS), 2), 1
        ),
        [(4, 1, 1)],
    )


def sum_pagerank_contributions(scores: dict[int, float], user: int) -> float:
    return sum(scores[friend] / len(GRAPH[friend]) for friend in GRAPH[user])


def test_pagerank_matches_reference_implementation(spark, data_dir):
    scores = dict.fromkeys(GRAPH, 1 / 6)
    for _ in range(20):
        scores = {
            user: 0.15 / 6
            + 0.85 * (sum_pagerank_contributions(scores, user) + scores[6] / 6)
            for user in GRAPH
        }
    assert_same_rows(named_queries()["user_pagerank"](spark, data_dir), scores.items())


def test_communities_match_reference_label_propagation(spark, data_dir):
    labels = {user: user for user in GRAPH}
    for _ in range(10):
        votes = {
            user: sorted(labels[node] for node in (user, *GRAPH[user]))
            for user in GRAPH
        }
        labels = {
            user: max(label_votes, key=label_votes.count)
            for user, label_votes in votes.items()
        }
    community_sizes = Counter(labels.values())
    expected = [(user, label, community_sizes[label]) for user, label in labels.items()]
    assert_same_rows(named_queries()["friend_communities"](spark, data_dir), expected)


def test_recorded_run_statistics_match_published_summary(spark):
    runs = [
        (n, 1, "d", "spark", 1, float(seconds), True, START)
        for n, seconds in enumerate(RECORDED_SECONDS.split())
    ]
    assert_same_rows(
        statistics.summarize_times(create_df(spark, "run_records", runs)),
        [("spark", *RECORDED_SUMMARY)],
    )


def test_recorded_recommendations_produce_expected_report_and_overlap(spark):
    recommendations_df = create_df(
        spark, "friend_lists", list(RECORDED_RECOMMENDATIONS.items())
    ).toDF("user_id", "recommendations")
    report_df = reports.report_lines(
        reports.build_report_users(recommendations_df, [9992]), recommendations_df
    )
    assert report_df.first().line == "User 9992: 9987,9989,35667,9991"
    requests_df = create_df(
        spark,
        "report_requests",
        [(n, 1, user) for n, user in enumerate(RECORDED_RECOMMENDATIONS)],
    )
    candidates_df = recommendations_df.select(
        "user_id", explode("recommendations").alias("candidate_id")
    )
    assert_same_rows(
        reports.report_overlap(requests_df, candidates_df),
        [(1, 9990, 9993, 7), (1, 9992, 9993, 1)],
    )
