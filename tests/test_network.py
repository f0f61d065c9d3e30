"""Tests comparing network analyses with brute-force results, with high-degree users split into blocks."""

import random
from itertools import count

import pytest

from kithmark.operators.network import (
    cohesion,
    components,
    distances,
    influence,
    similarity,
    triangles,
)
from kithmark.queries import network as queries
from kithmark.queries import network_sql
from tests.support import brute_force
from tests.support.comparing import assert_same_rows
from tests.support.odd_tables import FRIEND_LISTS
from tests.support.tables import create_friend_lists_df, read_rows, write_tables

ROWS = list(FRIEND_LISTS)
ROWS += [
    (user + 1000, [f + 1000 for f in friends or []])
    for user, friends in brute_force.generate_random_friend_lists(3)
]
ROWS += [(user, [user + 500, *range(1010, 1040)]) for user in (2000, 2001)] + [
    (2002, [2003] * 40)
]
GRAPH = brute_force.build_undirected_graph(ROWS)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("network"), {"friend_lists": ROWS})


ANALYSES = {
    "strength": (triangles.friendship_strength, network_sql.FRIENDSHIP_STRENGTH),
    "clustering": (triangles.clustering, network_sql.CLUSTERING),
    "pagerank": (influence.pagerank, network_sql.PAGERANK),
    "walks": (
        lambda net: influence.random_walk_candidates(net, [924, 9019, 9020]),
        network_sql.RANDOM_WALK_CANDIDATES,
    ),
    "communities": (cohesion.communities, network_sql.COMMUNITIES),
    "separation": (
        lambda net: distances.distances_from(net, distances.highest_degree_user(net)),
        network_sql.SEPARATION,
    ),
    "similar users": (similarity.similar_users, network_sql.SIMILAR_USERS),
}


def compute_shortest_paths(graph: dict[int, set[int]], source: int) -> list[tuple]:
    hops = brute_force.compute_hop_distances(graph, source)
    predecessors = {
        user: [friend for friend in graph[user] if hops[friend] < hops[user]]
        for user in hops
    }
    return [
        (user, hops.get(user), min(predecessors.get(user, []), default=None))
        for user in graph
    ]


def test_queries_without_sql_reference_match_brute_force(spark, small_dir):
    graph = brute_force.build_undirected_graph(read_rows(small_dir, "friend_lists"))
    assert_same_rows(
        queries.user_core_numbers(spark, small_dir),
        brute_force.compute_core_numbers(graph),
    )
    assert_same_rows(
        queries.recommendation_backfill(spark, small_dir),
        brute_force.get_backfill_candidates(graph),
    )


def test_long_path_graph_is_single_connected_component(spark):
    ids = random.Random(5).sample(range(10**6), 300)
    rows = [*((a, [b]) for a, b in zip(ids, ids[1:])), (-1, [-1])]
    expected = [*((user, min(ids), 300) for user in ids), (-1, -1, 1)]
    assert_same_rows(
        components.connected_components(create_friend_lists_df(spark, rows)), expected
    )
