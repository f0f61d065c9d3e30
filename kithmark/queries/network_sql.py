"""DuckDB reference queries for :mod:`kithmark.queries.network`."""

from kithmark.operators.graph.reports import REPORT_USERS
from kithmark.queries.shared_sql import NETWORK

_COMMON_FRIENDS_CTES = f"""WITH {NETWORK},
common AS (
    SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS mutual
    FROM edges x JOIN edges y ON x.friend_id = y.friend_id AND x.user_id <> y.user_id GROUP BY ALL),
shared AS (
    SELECT user_id, friend_id, coalesce(mutual, 0) AS mutual
    FROM edges LEFT JOIN common ON user_a = user_id AND user_b = friend_id)"""

FRIENDSHIP_STRENGTH = f"""{_COMMON_FRIENDS_CTES}
SELECT s.user_id AS user_a, s.friend_id AS user_b, mutual AS mutual_friends,
       coalesce(mutual / nullif(a.friend_count + b.friend_count - 2 - mutual, 0), 0) AS overlap
FROM shared s JOIN degrees a ON a.user_id = s.user_id JOIN degrees b ON b.user_id = s.friend_id
WHERE s.user_id < s.friend_id"""

CLUSTERING = f"""{_COMMON_FRIENDS_CTES}
SELECT user_id, friend_count, (coalesce(sum(mutual), 0) // 2)::BIGINT AS triangles,
       coalesce(triangles / nullif(friend_count * (friend_count - 1) / 2, 0), 0) AS clustering
FROM degrees LEFT JOIN shared USING (user_id) GROUP BY user_id, friend_count"""

SIMILAR_USERS = f"""{_COMMON_FRIENDS_CTES}
SELECT user_a, user_b, mutual AS mutual_friends, mutual / (a.friend_count + b.friend_count - mutual) AS similarity
FROM common JOIN degrees a ON a.user_id = user_a JOIN degrees b ON b.user_id = user_b
WHERE user_a < user_b AND least(a.friend_count, b.friend_count) >= 5 AND similarity >= 0.5"""

COMPONENTS = f"""WITH RECURSIVE {NETWORK},
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM degrees d
    WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = d.user_id AND e.friend_id < d.user_id)
    UNION SELECT friend_id, origin FROM reached JOIN edges USING (user_id) WHERE friend_id > origin)
SELECT user_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY user_id"""

SEPARATION = f"""WITH RECURSIVE {NETWORK},
levels(user_id, hops, via_id) USING KEY (user_id) AS (
    (SELECT user_id, 0, NULL::BIGINT FROM degrees ORDER BY friend_count DESC, user_id LIMIT 1)
    UNION ALL
    (SELECT friend_id, min(hops) + 1, min(user_id) FROM levels JOIN edges USING (user_id)
     WHERE friend_id NOT IN (SELECT user_id FROM recurring.levels) GROUP BY friend_id))
SELECT user_id, hops, via_id FROM degrees LEFT JOIN levels USING (user_id)"""

PAGERANK = f"""WITH RECURSIVE {NETWORK},
size AS (SELECT count(*) AS n FROM degrees),
scores(step, user_id, friend_count, score) AS (
    SELECT 0, user_id, friend_count, 1 / n FROM degrees, size
    UNION ALL
    SELECT step + 1, user_id, friend_count,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + coalesce(sum(score) FILTER (friend_count = 0) OVER (), 0) / n)
    FROM size, scores LEFT JOIN (
        SELECT friend_id AS user_id, sum(score / friend_count) AS inflow
        FROM scores JOIN edges USING (user_id) GROUP BY friend_id) USING (user_id)
    WHERE step < 20)
SELECT user_id, score FROM scores WHERE step = 20"""

RANDOM_WALK_CANDIDATES = f"""WITH RECURSIVE {NETWORK},
walks(step, source, user_id, score) AS (
    SELECT 0, user_id, user_id, 1::DOUBLE FROM degrees WHERE friend_count > 0 AND user_id IN {REPORT_USERS}
    UNION ALL
    SELECT step + 1, source, user_id, sum(share) FROM (
        SELECT step, source, friend_id AS user_id, 0.85 * score / friend_count AS share
        FROM walks JOIN edges USING (user_id) JOIN degrees USING (user_id)
        UNION ALL SELECT DISTINCT step, source, source, 0.15 FROM walks)
    WHERE step < 10 GROUP BY step, source, user_id)
SELECT source AS user_id,
       (row_number() OVER (PARTITION BY source ORDER BY round(score, 12) DESC, w.user_id))::INT AS slot,
       w.user_id AS candidate_id, score
FROM walks w ANTI JOIN edges e ON e.user_id = source AND e.friend_id = w.user_id
WHERE step = 10 AND score > 0 AND w.user_id <> source QUALIFY slot <= 10"""

COMMUNITIES = f"""WITH RECURSIVE {NETWORK},
voters AS (SELECT * FROM edges UNION ALL SELECT user_id, user_id FROM degrees),
labels(step, user_id, label) AS (
    SELECT 0, user_id, user_id FROM degrees
    UNION ALL
    SELECT step + 1, friend_id, first(label ORDER BY votes DESC, label) FROM (
        SELECT step, friend_id, label, count(*) AS votes FROM labels JOIN voters USING (user_id) GROUP BY ALL)
    WHERE step < 10 GROUP BY step, friend_id)
SELECT user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels WHERE step = 10"""
