"""DuckDB reference queries for :mod:`kithmark.queries.friend_lists`."""

from kithmark.queries.shared_sql import (
    PAIR_KEY,
    SHARD,
    STORED_LISTS,
    UPDATED_LISTS,
    array_join_sql,
    build_scoring_ctes,
)

_SCORING_CTES = f"WITH {STORED_LISTS}, {build_scoring_ctes()}"

USER_APPEARANCES = f"""{_SCORING_CTES}
SELECT u.user_id,
       (SELECT count(*) FROM lists l WHERE l.user_id = u.user_id) AS own_rows,
       (SELECT count(*) FROM items i WHERE i.user_id = u.user_id) AS entries_out,
       (SELECT count(*) FROM items i WHERE i.item = u.user_id) AS entries_in
FROM users u"""

EXISTING_PAIRS = f"""{_SCORING_CTES}
SELECT least(user_id, item) AS user_a, greatest(user_id, item) AS user_b, count(*) AS entries,
       count(DISTINCT user_id) = 2 OR user_a = user_b AS both_sides
FROM items GROUP BY user_a, user_b"""

MUTUAL_COUNTS = f"""{_SCORING_CTES}
SELECT user_a, user_b, mutual_count, linked.user_a IS NOT NULL AS already_friends
FROM counted LEFT JOIN linked USING (user_a, user_b)"""

CANDIDATE_PAIRS = f"{_SCORING_CTES} SELECT * FROM pairs"

SHARD_SIZES = f"""{_SCORING_CTES},
lines AS (SELECT {PAIR_KEY} AS pair_key, {SHARD} AS shard, pair_key || chr(9) || mutual_count || chr(10) AS line
          FROM pairs)
SELECT shard, count(line) AS pairs, coalesce(sum(strlen(line)), 0)::BIGINT AS size_bytes
FROM (SELECT range::INT AS shard FROM range(6)) LEFT JOIN lines USING (shard) GROUP BY shard"""

WORKLOAD_PROFILE = f"""{_SCORING_CTES}
SELECT (SELECT count(*) FROM lists) AS input_rows,
       (SELECT count(*) FROM items) + (SELECT count(*) FROM wedges) AS evidence_rows,
       (SELECT count(*) FROM users) AS user_count,
       (SELECT count(*) FROM pairs) AS candidate_pairs,
       (SELECT count(DISTINCT user_id) FROM scored) AS users_with_candidates"""

LENGTH_DISTRIBUTION = f"""WITH {STORED_LISTS},
lengths AS (
    SELECT len(friends)::INT AS list_length, count(*) AS list_count,
           sum(len(friends) * (len(friends) - 1) // 2)::BIGINT AS wedges
    FROM lists GROUP BY ALL)
SELECT *, sum(wedges) OVER (ORDER BY list_length DESC) / nullif(sum(wedges) OVER (), 0) AS tail_share FROM lengths"""

ADJACENCY_VIOLATIONS = f"""{_SCORING_CTES},
listed AS (SELECT DISTINCT user_id, item FROM items),
problems AS (
    SELECT user_id, 'extra_rows' AS problem, count(*) - 1 AS occurrences FROM lists GROUP BY user_id
    UNION ALL SELECT user_id, 'null_item', sum(len(friends) - list_count(friends)) FROM friend_lists GROUP BY user_id
    UNION ALL SELECT user_id, 'repeated_friend', count(*) - count(DISTINCT (list_id, item)) FROM items GROUP BY user_id
    UNION ALL SELECT user_id, 'self_listed', count(*) FROM items WHERE item = user_id GROUP BY user_id
    UNION ALL SELECT x.user_id, 'one_sided', count(*)
        FROM listed x ANTI JOIN listed y ON x.user_id = y.item AND x.item = y.user_id GROUP BY x.user_id
    UNION ALL SELECT item, 'no_row', count(*) FROM listed ANTI JOIN lists ON item = lists.user_id GROUP BY item)
SELECT user_id, problem, occurrences::BIGINT AS occurrences FROM problems WHERE occurrences > 0"""

MERGED_LISTS = f"WITH {UPDATED_LISTS} SELECT user_id, {array_join_sql('friends')} AS friends, update_id FROM updated"

FRIENDSHIP_PERIODS = """WITH
winners AS (
    SELECT user_id, friends, updated_at FROM friend_list_updates
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY update_id DESC) = 1),
versions AS (FROM winners UNION ALL SELECT user_id, friends, '-infinity'::TIMESTAMP FROM friend_lists),
listings AS (
    SELECT user_id, unnest(friends) AS friend_id, updated_at AS since,
           (SELECT coalesce(min(w.updated_at), 'infinity') FROM winners w
            WHERE w.user_id = v.user_id AND w.updated_at > v.updated_at) AS until
    FROM versions v),
spans AS (
    SELECT DISTINCT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b, since, until
    FROM listings WHERE user_id <> friend_id),
gaps AS (
    SELECT *, coalesce(since > max(until) OVER (PARTITION BY user_a, user_b ORDER BY since, until
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM spans),
periods AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY user_a, user_b ORDER BY since, until))::INT AS period_no FROM gaps)
SELECT user_a, user_b, period_no, nullif(min(since), '-infinity') AS valid_from,
       nullif(max(until), 'infinity') AS valid_to
FROM periods GROUP BY ALL"""
