"""DuckDB reference queries for :mod:`kithmark.queries.graph_files`."""

from kithmark.operators.graph.reports import REPORT_USERS
from kithmark.queries.shared_sql import (
    NETWORK,
    PAIR_KEY,
    PARSED_LINES,
    SHARD,
    STORED_LISTS,
    count,
    array_join_sql,
    number,
    build_scoring_ctes,
    trim_sql,
)

_TEXT_SCORING_CTES = f"WITH {PARSED_LINES}, {build_scoring_ctes('parsed')}"

_LATEST_COUNTS_CTES = f"""
pair_fields AS (SELECT line_id, string_split(line, chr(9)) AS fields FROM pair_count_lines),
pair_texts AS (
    SELECT line_id, string_split(fields[1], ',') AS ids, fields[2] AS amount FROM pair_fields WHERE len(fields) = 2),
pair_values AS (
    SELECT line_id, {number('ids[1]')} AS a, {number('ids[2]')} AS b, {count('amount')} AS mutual_count
    FROM pair_texts WHERE len(ids) = 2),
latest_counts AS (
    SELECT least(a, b) AS user_a, greatest(a, b) AS user_b, mutual_count, line_id
    FROM pair_values WHERE a IS NOT NULL AND b IS NOT NULL AND mutual_count > 0
    QUALIFY row_number() OVER (PARTITION BY user_a, user_b ORDER BY line_id DESC) = 1)"""

_MERGED_SCORES_CTES = f"""
score_fields AS (SELECT string_split(line, chr(9)) AS fields FROM scored_lines),
score_items AS (
    SELECT {number('fields[1]')} AS user_id, string_split(unnest(string_split(fields[2], ',')), ':') AS parts
    FROM score_fields WHERE len(fields) = 2),
score_values AS (
    SELECT user_id, {number('parts[1]')} AS candidate_id, {count('parts[2]')} AS amount
    FROM score_items WHERE len(parts) = 2),
merged AS (
    SELECT user_id, candidate_id, sum(amount) AS mutual_count FROM score_values
    WHERE user_id IS NOT NULL AND candidate_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)"""

FRIEND_RECOMMENDATIONS = f"{_TEXT_SCORING_CTES} SELECT * FROM recommended"

_REPORT = f"""
named AS (SELECT unnest(ids)::BIGINT AS user_id, generate_subscripts(ids, 1)::INT AS slot
          FROM (SELECT {list(REPORT_USERS)} AS ids))
SELECT slot, user_id,
       'User ' || user_id || ': ' || coalesce(nullif(recommendations, ''), 'No recommendations found') AS line
FROM named LEFT JOIN reported USING (user_id)"""

FRIEND_REPORT = f"WITH reported AS ({FRIEND_RECOMMENDATIONS}), {_REPORT}"

PAIR_EVIDENCE = f"""{_TEXT_SCORING_CTES}
SELECT {PAIR_KEY} AS pair_key, via AS marker FROM wedges
UNION ALL SELECT {PAIR_KEY}, -1 FROM (SELECT user_id AS user_a, item AS user_b FROM items)"""

PAIR_SHARDS = f"{_TEXT_SCORING_CTES} SELECT {PAIR_KEY} AS pair_key, {SHARD} AS shard, mutual_count FROM pairs"

CANDIDATE_LISTS = f"""WITH {_LATEST_COUNTS_CTES}
SELECT user_id,
       string_agg(candidate_id || ':' || mutual_count, ',' ORDER BY mutual_count DESC, candidate_id) AS candidates
FROM (SELECT user_a AS user_id, user_b AS candidate_id, mutual_count FROM latest_counts
      UNION SELECT user_b, user_a, mutual_count FROM latest_counts)
GROUP BY user_id"""

MERGED_RECOMMENDATIONS = f"""{_TEXT_SCORING_CTES}, {_MERGED_SCORES_CTES},
best AS (SELECT user_id, list(candidate_id ORDER BY mutual_count DESC, candidate_id)[:10] AS ids
         FROM merged GROUP BY user_id)
SELECT user_id, {array_join_sql('ids')} AS recommendations FROM users LEFT JOIN best USING (user_id)"""

MERGED_REPORT = f"WITH reported AS ({MERGED_RECOMMENDATIONS}), {_REPORT}"

STAGED_RECOMMENDATIONS = f"""{_TEXT_SCORING_CTES}
SELECT user_id, count(candidate_id) AS candidate_count, recommendations
FROM recommended LEFT JOIN scored USING (user_id) GROUP BY ALL"""

INGESTED_LISTS = f"""WITH {PARSED_LINES}
SELECT line_id, user_id, {array_join_sql('friends')} AS friends, len(parsed.friends) AS friend_count,
       given - len(parsed.friends) AS dropped_items
FROM parsed"""

LINE_STATUS_COUNTS = f"""WITH
lines AS (
    SELECT 'adjacency_lines' AS source_table, line_id, {trim_sql('line')} AS line FROM adjacency_lines
    UNION ALL SELECT 'pair_count_lines', line_id, line FROM pair_count_lines
    UNION ALL SELECT 'scored_lines', line_id, line FROM scored_lines),
split AS (
    SELECT *, string_split(line, chr(9)) AS fields, string_split(fields[1], ',') AS ids,
           list_filter(string_split(fields[2], ','), lambda t: {trim_sql('t')} <> '') AS items,
           source_table = 'adjacency_lines' AS is_list, source_table = 'pair_count_lines' AS is_pair
    FROM lines),
verdicts AS (
    SELECT source_table, line_id, CASE
        WHEN line IS NULL OR {trim_sql('line')} = '' THEN 'blank'
        WHEN is_list AND {number('line')} IS NOT NULL THEN 'no_friends'
        WHEN len(fields) <> 2 THEN 'field_count'
        WHEN is_pair AND {count('fields[2]')} IS NULL THEN 'bad_count'
        WHEN is_pair AND {count('fields[2]')} < 1 THEN 'not_positive'
        WHEN is_pair AND (len(ids) <> 2 OR {number('ids[1]')} IS NULL OR {number('ids[2]')} IS NULL) THEN 'bad_key'
        WHEN is_pair THEN 'ok'
        WHEN {number('fields[1]')} IS NULL THEN 'bad_key'
        WHEN is_list AND len(list_filter(items, lambda t: {number('t')} IS NULL)) > 0 THEN 'bad_item'
        WHEN NOT is_list AND len(list_filter(
            list_transform(items, lambda t: string_split(t, ':')),
            lambda p: len(p) <> 2 OR {number('p[1]')} IS NULL OR {count('p[2]')} IS NULL)) > 0 THEN 'bad_item'
        ELSE 'ok' END AS status
    FROM split)
SELECT source_table, status, count(*) AS line_count, min(line_id) AS first_line_id FROM verdicts GROUP BY ALL"""

LATEST_PAIR_COUNTS = f"WITH {_LATEST_COUNTS_CTES} SELECT * FROM latest_counts"

MERGED_SCORES = f"""WITH {_MERGED_SCORES_CTES}
SELECT * REPLACE (try_cast(mutual_count AS BIGINT) AS mutual_count) FROM merged"""

AUDITED_CANDIDATES = f"""WITH {_MERGED_SCORES_CTES}, {STORED_LISTS}, {build_scoring_ctes()},
claims AS (
    SELECT user_id, candidate_id, try_cast(mutual_count AS BIGINT) AS claimed_count,
           least(user_id, candidate_id) AS user_a, greatest(user_id, candidate_id) AS user_b
    FROM merged)
SELECT user_id, candidate_id, claimed_count, coalesce(counted.mutual_count, 0) AS mutual_count, CASE
    WHEN user_id NOT IN (FROM users) OR candidate_id NOT IN (FROM users) THEN 'unknown_user'
    WHEN linked.user_a IS NOT NULL THEN 'already_friends'
    WHEN counted.mutual_count IS NULL THEN 'no_mutual_friend'
    WHEN counted.mutual_count = claimed_count THEN 'ok'
    ELSE 'wrong_count' END AS status
FROM claims LEFT JOIN counted USING (user_a, user_b) LEFT JOIN linked USING (user_a, user_b)"""

MERGED_TEXT_IDS = f"""WITH {_LATEST_COUNTS_CTES}, {_MERGED_SCORES_CTES},
named_pairs AS (
    SELECT {trim_sql('ids[1]')} AS a, {trim_sql('ids[2]')} AS b, {count('amount')} AS n
    FROM pair_texts WHERE len(ids) = 2 AND n > 0 AND a SIMILAR TO '[^:]+' AND b SIMILAR TO '[^:]+'
    QUALIFY row_number() OVER (PARTITION BY least(a, b), greatest(a, b) ORDER BY line_id DESC) = 1),
named_items AS (
    SELECT {trim_sql('fields[1]')} AS a, string_split(unnest(string_split(fields[2], ',')), ':') AS parts
    FROM score_fields WHERE len(fields) = 2 AND a SIMILAR TO '[^,:]+'),
named_sums AS (
    SELECT a, b, sum(n) AS total, CASE WHEN b SIMILAR TO '[0-9]+' THEN ltrim(b, '0') END AS digits
    FROM (FROM named_pairs
          UNION ALL SELECT b, a, n FROM named_pairs WHERE a <> b
          UNION ALL SELECT a, {trim_sql('parts[1]')}, {count('parts[2]')} FROM named_items WHERE len(parts) = 2)
    WHERE b <> '' AND n IS NOT NULL GROUP BY a, b)
SELECT a AS user_id, count(*) AS candidate_count,
       {array_join_sql('list(b ORDER BY total DESC, length(digits) NULLS LAST, digits, b)[:10]')} AS recommendations
FROM named_sums GROUP BY a"""

REPAIRED_LISTS = f"""WITH {NETWORK},
added AS (SELECT user_id, count(*) AS added FROM edges ANTI JOIN entries USING (user_id, friend_id) GROUP BY user_id)
SELECT user_id, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS friends, friend_count,
       coalesce(added, 0) AS added
FROM degrees LEFT JOIN edges USING (user_id) LEFT JOIN added USING (user_id) GROUP BY ALL"""

FRIENDSHIP_CHANGES = f"""{_TEXT_SCORING_CTES}, {STORED_LISTS}, {build_scoring_ctes(prefix='stored_')}
SELECT * FROM (
    SELECT *, 'added' AS status FROM linked ANTI JOIN stored_linked USING (user_a, user_b)
    UNION ALL SELECT *, 'removed' FROM stored_linked ANTI JOIN linked USING (user_a, user_b))
WHERE user_a <> user_b"""
