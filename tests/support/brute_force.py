"""Brute-force reference implementations of the graph algorithms, for small inputs."""

import math
import random
from collections import Counter, defaultdict, deque
from collections.abc import Sequence
from itertools import combinations

FriendListRows = Sequence[tuple[int, list | None]]


def generate_random_friend_lists(
    seed: int, n_users: int = 60, n_long_lists: int = 4
) -> list[tuple[int, list]]:
    """Generate a dirty graph with a high-degree user, overlapping long lists, duplicate friends and a duplicate row."""
    rng = random.Random(seed)
    lists = [
        (user, rng.choices(range(n_users), k=rng.randint(0, 4)))
        for user in range(n_users - 5)
    ]
    lists = [
        (user, [*friends, 7] if user % 3 == 0 else friends) for user, friends in lists
    ]
    lists += [
        (rng.randrange(n_users), rng.choices(range(n_users + 5), k=rng.randint(9, 40)))
        for _ in range(n_long_lists)
    ]
    return [*lists, lists[-1], (n_users + 9, None)]


def drop_null_friends(lists: FriendListRows) -> list[tuple[int, list]]:
    return [
        (owner, [friend for friend in friends or [] if friend is not None])
        for owner, friends in lists
    ]


def compute_pair_scores(
    lists: FriendListRows, weighted: bool = False, longest: float = math.inf
) -> Counter:
    """Score each unordered pair of non-friends, counting only lists with at most ``longest`` members."""
    scores, edges = Counter(), set()
    for owner, friends in drop_null_friends(lists):
        edges.update(tuple(sorted((owner, friend))) for friend in friends)
        members = sorted(set(friends) - {owner} if weighted else friends)
        if len(members) <= longest:
            for pair in combinations(members, 2):
                scores[pair] += 1 / math.log(len(members)) if weighted else 1
    return Counter({pair: score for pair, score in scores.items() if pair not in edges})


def get_top_candidates(
    lists: FriendListRows, k: int = 10, **scoring_options
) -> list[tuple]:
    """Return the top ``k`` candidates per user as ``(user, slot, candidate, score)`` rows."""
    scores_by_user = defaultdict(dict)
    for (user_a, user_b), score in compute_pair_scores(
        lists, **scoring_options
    ).items():
        scores_by_user[user_a][user_b] = scores_by_user[user_b][user_a] = score
    return [
        (user, slot, candidate, scores[candidate])
        for user, scores in scores_by_user.items()
        for slot, candidate in enumerate(
            sorted(scores, key=lambda c: (-round(scores[c], 9), c))[:k], start=1
        )
    ]


def compute_recommendations(lists: FriendListRows, k: int = 10) -> list[tuple]:
    """Return a ``(user, [candidates])`` row for every user, including those with no candidates."""
    recommendations = {user: [] for user in build_undirected_graph(lists)}
    for user, _, candidate, _ in get_top_candidates(lists, k):
        recommendations[user].append(candidate)
    return list(recommendations.items())


def apply_updates(lists: FriendListRows, updates: Sequence[tuple]) -> list[tuple]:
    """Upsert each user's latest ``(update_id, user, friends, time)`` update. Null ``friends`` deletes the list."""
    latest_by_user = {
        user: friends
        for _, user, friends, _ in sorted(updates, key=lambda row: (row[3], row[0]))
    }
    unchanged_rows = [
        (user, friends) for user, friends in lists if user not in latest_by_user
    ]
    return unchanged_rows + [
        (user, friends)
        for user, friends in latest_by_user.items()
        if friends is not None
    ]


def build_undirected_graph(lists: FriendListRows) -> dict[int, set[int]]:
    """Build undirected adjacency sets, without self-loops or duplicate edges."""
    graph = {}
    for owner, friends in drop_null_friends(lists):
        graph.setdefault(owner, set())
        for friend in set(friends) - {owner}:
            graph[owner].add(friend)
            graph.setdefault(friend, set()).add(owner)
    return graph


def compute_hop_distances(graph: dict[int, set[int]], source: int) -> dict[int, int]:
    hops, queue = {source: 0}, deque([source])
    while queue:
        user = queue.popleft()
        for friend in graph[user] - hops.keys():
            hops[friend] = hops[user] + 1
            queue.append(friend)
    return hops


def get_backfill_candidates(graph: dict[int, set[int]], k: int = 10) -> list[tuple]:
    """Return ``(user, slot, candidate, hops)`` rows for those of the ``k`` nearest non-friends over two hops away."""
    rows = []
    for user in graph:
        nearest = sorted(
            (hops, candidate)
            for candidate, hops in compute_hop_distances(graph, user).items()
            if hops >= 2
        )[:k]
        rows += [
            (user, slot, candidate, hops)
            for slot, (hops, candidate) in enumerate(nearest, start=1)
            if hops > 2
        ]
    return rows


def compute_core_numbers(graph: dict[int, set[int]]) -> list[tuple]:
    """Return ``(user, degree, core number)`` rows by repeatedly removing the minimum-degree user."""
    remaining_degrees = {user: len(friends) for user, friends in graph.items()}
    core_number = 0
    rows = []
    while remaining_degrees:
        user = min(remaining_degrees, key=remaining_degrees.get)
        core_number = max(core_number, remaining_degrees.pop(user))
        rows.append((user, len(graph[user]), core_number))
        for friend in graph[user] & remaining_degrees.keys():
            remaining_degrees[friend] -= 1
    return rows
