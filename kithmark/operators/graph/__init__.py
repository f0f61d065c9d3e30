"""Graph operators on friend lists (adjacency lists).

``lists`` always refers to the output of :func:`kithmark.operators.graph.lists.clean_lists`: rows of
``user_id`` and ``friends``, without nulls. Each row is a separate list. Lists are not merged,
deduplicated or symmetrized, so every pair of positions in a list counts as one mutual friendship.
"""
