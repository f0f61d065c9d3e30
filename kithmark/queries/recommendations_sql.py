"""DuckDB SQL equivalents of the queries in :mod:`kithmark.queries.recommendations`."""

from kithmark.queries.shared_sql import STORED_LISTS, UPDATED_LISTS, build_scoring_ctes

_SCORING_CTES = f"WITH {STORED_LISTS}, {build_scoring_ctes()}"

TOP_CANDIDATES = f"{_SCORING_CTES} SELECT * FROM ranked"

WEIGHTED_CANDIDATES = f"""{_SCORING_CTES},
reduced AS (
    SELECT *, count(*) OVER (PARTITION BY list_id) AS d
    FROM (SELECT DISTINCT list_id, item FROM items WHERE item <> user_id)),
weighted AS (
    SELECT x.item AS user_id, y.item AS candidate_id, sum(1 / ln(x.d)) AS score
    FROM reduced x JOIN reduced y ON x.list_id = y.list_id AND x.item <> y.item
    ANTI JOIN linked ON user_a = least(x.item, y.item) AND user_b = greatest(x.item, y.item)
    GROUP BY ALL)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, candidate_id))::INT AS slot,
       candidate_id, score
FROM weighted QUALIFY slot <= 10"""

ANSWERED_REQUESTS = f"""{_SCORING_CTES}
SELECT request_id, report_id, (row_number() OVER (PARTITION BY report_id ORDER BY request_id))::INT AS slot,
       user_id, coalesce(recommendations, '') AS recommendations
FROM report_requests LEFT JOIN recommended USING (user_id)"""

REPORT_OVERLAP = f"""{_SCORING_CTES},
shown AS (SELECT DISTINCT report_id, user_id, candidate_id FROM report_requests JOIN ranked USING (user_id))
SELECT report_id, x.user_id AS user_a, y.user_id AS user_b, count(*) AS shared
FROM shown x JOIN shown y USING (report_id, candidate_id) WHERE x.user_id < y.user_id GROUP BY ALL"""

RECOMMENDATION_REASONS = f"""{_SCORING_CTES}
SELECT user_id, slot, candidate_id, mutual_count, array_to_string(list_sort(list(DISTINCT via)), ',') AS via
FROM ranked JOIN wedges ON user_a = least(user_id, candidate_id) AND user_b = greatest(user_id, candidate_id)
GROUP BY user_id, slot, candidate_id, mutual_count"""

COVERAGE = f"""{_SCORING_CTES},
lengths AS (SELECT user_id, count(slot) AS list_length FROM users LEFT JOIN ranked USING (user_id) GROUP BY user_id)
SELECT range::INT AS list_length, count(user_id) AS user_count,
       coalesce(user_count / nullif((SELECT count(*) FROM users), 0), 0) AS share
FROM range(11) LEFT JOIN lengths ON lengths.list_length = range GROUP BY range"""

EXPOSURE = f"""{_SCORING_CTES}
SELECT x.candidate_id, count(*) AS shown_to, count(*) FILTER (x.slot = 1) AS shown_first, count(y.slot) AS reciprocal
FROM ranked x LEFT JOIN ranked y ON x.user_id = y.candidate_id AND x.candidate_id = y.user_id
WHERE x.user_id <> x.candidate_id GROUP BY x.candidate_id"""

CUTOFF_TIES = f"""{_SCORING_CTES},
unshown AS (
    SELECT user_id, max(mutual_count) AS mutual_count FROM scored ANTI JOIN ranked USING (user_id, candidate_id)
    GROUP BY user_id)
SELECT user_id, mutual_count, count(*) AS tied_slots
FROM ranked JOIN unshown USING (user_id, mutual_count) GROUP BY ALL"""

HIT_RATE = f"""{_SCORING_CTES},
later AS (SELECT user_id, unnest(friends) AS candidate_id FROM friend_list_updates),
fresh AS (
    SELECT DISTINCT user_id, candidate_id FROM later
    ANTI JOIN linked ON user_a = least(user_id, candidate_id) AND user_b = greatest(user_id, candidate_id)
    WHERE user_id <> candidate_id)
SELECT *, hits / nullif(shown, 0) AS precision_at_k, hits / nullif(new_links, 0) AS recall_at_k
FROM (SELECT range::INT AS k,
             (SELECT count(*) FROM ranked WHERE slot <= range) AS shown,
             (SELECT count(*) FROM ranked JOIN fresh USING (user_id, candidate_id) WHERE slot <= range) AS hits,
             (SELECT count(*) FROM fresh) AS new_links
      FROM range(1, 11))"""

REFRESHED_RECOMMENDATIONS = f"""{_SCORING_CTES}, {UPDATED_LISTS}, {build_scoring_ctes('updated', 'new_')}
SELECT user_id, coalesce(o.recommendations, '') AS old_recommendations,
       coalesce(n.recommendations, '') AS new_recommendations
FROM recommended o FULL JOIN new_recommended n USING (user_id) WHERE old_recommendations <> new_recommendations"""
