"""Shared DuckDB SQL expressions and common table expressions (CTEs)."""

# Code points treated as whitespace, for use in a regex character class.
WHITESPACE_CHARS = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
EMPTY_ID_ARRAY = "[]::BIGINT[]"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def number(expr: str, sign: str = "") -> str:
    """Return SQL that trims a string and parses it as a BIGINT ID, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{sign}[0-9]{{1,18}}') THEN {trim_sql(expr)}::BIGINT END"


def count(expr: str) -> str:
    """Return SQL that trims a string and parses it as an optionally signed count, yielding null if invalid."""
    return number(expr, "[+-]?")


def array_compact_sql(array_expr: str) -> str:
    """Return SQL that removes null elements from an array, treating a null array as empty."""
    return f"coalesce(list_filter({array_expr}, lambda f: f IS NOT NULL), {EMPTY_ID_ARRAY})"


def array_join_sql(array_expr: str) -> str:
    """Return SQL that joins array elements with commas, yielding an empty string for a null or empty array."""
    return f"coalesce(array_to_string({array_expr}, ','), '')"


def build_scoring_ctes(source_table: str = "lists", prefix: str = "") -> str:
    """Build CTEs that derive users, pairs, ranked candidates and recommendations from a table of friend lists."""
    p = prefix
    return f"""
{p}numbered AS MATERIALIZED (SELECT row_number() OVER () AS list_id, user_id, friends FROM {source_table}),
{p}items AS (
    SELECT list_id, user_id, unnest(friends) AS item, generate_subscripts(friends, 1) AS place FROM {p}numbered),
{p}users AS (SELECT user_id FROM {p}numbered UNION SELECT item FROM {p}items),
{p}linked AS (SELECT DISTINCT least(user_id, item) AS user_a, greatest(user_id, item) AS user_b FROM {p}items),
{p}wedges AS (
    SELECT least(x.item, y.item) AS user_a, greatest(x.item, y.item) AS user_b, x.user_id AS via
    FROM {p}items x JOIN {p}items y ON x.list_id = y.list_id AND x.place < y.place),
{p}counted AS (SELECT user_a, user_b, count(*) AS mutual_count FROM {p}wedges GROUP BY ALL),
{p}pairs AS (SELECT * FROM {p}counted ANTI JOIN {p}linked USING (user_a, user_b)),
{p}scored AS (
    SELECT user_a AS user_id, user_b AS candidate_id, mutual_count FROM {p}pairs
    UNION SELECT user_b, user_a, mutual_count FROM {p}pairs),
{p}ranked AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id))::INT AS slot,
           candidate_id, mutual_count
    FROM {p}scored QUALIFY slot <= 10),
{p}recommended AS (
    SELECT user_id, coalesce(string_agg(candidate_id, ',' ORDER BY slot), '') AS recommendations
    FROM {p}users LEFT JOIN {p}ranked USING (user_id) GROUP BY user_id)"""


PAIR_KEY = "least(user_a::VARCHAR, user_b::VARCHAR) || ',' || greatest(user_a::VARCHAR, user_b::VARCHAR)"
SHARD = "(('0x' || substr(md5(pair_key), 1, 8))::BIGINT % 6)::INT"

STORED_LISTS = f"lists AS (SELECT user_id, {array_compact_sql('friends')} AS friends FROM friend_lists)"

PARSED_LINES = f"""
split_lines AS (SELECT line_id, string_split({trim_sql('line')}, chr(9)) AS fields FROM adjacency_lines),
owned_lines AS (
    SELECT line_id, {number('fields[1]')} AS user_id,
           CASE WHEN len(fields) = 2 THEN string_split(fields[2], ',') ELSE [] END AS texts
    FROM split_lines),
parsed AS (
    SELECT line_id, user_id, {array_compact_sql(f"list_transform(texts, lambda t: {number('t')})")} AS friends,
           len(list_filter(texts, lambda t: {trim_sql('t')} <> '')) AS given
    FROM owned_lines WHERE user_id IS NOT NULL)"""

LATEST_UPDATES = """
latest AS (
    SELECT * FROM friend_list_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1)"""

UPDATED_LISTS = f"""{LATEST_UPDATES},
updated AS (
    SELECT user_id, {array_compact_sql('friends')} AS friends, NULL::BIGINT AS update_id
    FROM friend_lists ANTI JOIN latest USING (user_id)
    UNION ALL
    SELECT user_id, {array_compact_sql('latest.friends')}, update_id FROM latest WHERE latest.friends IS NOT NULL)"""

NETWORK = f"""{STORED_LISTS},
entries AS (SELECT user_id, unnest(friends) AS friend_id FROM lists),
edges AS MATERIALIZED (
    SELECT user_id, friend_id FROM entries WHERE user_id <> friend_id
    UNION SELECT friend_id, user_id FROM entries WHERE user_id <> friend_id),
degrees AS MATERIALIZED (
    SELECT user_id, count(friend_id) AS friend_count
    FROM (SELECT user_id FROM lists UNION SELECT friend_id FROM entries) LEFT JOIN edges USING (user_id)
    GROUP BY user_id)"""

WORDS = f"words AS (SELECT dataset, unnest(regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+')) AS word FROM corpus_lines)"

TIMED_RUNS = """
timed AS (SELECT *, execution_time_seconds AS seconds FROM run_records WHERE success AND isfinite(seconds))"""

LOGGED_RUNS = rf"""
printed AS (
    SELECT *, string_split({trim_sql('output')}, chr(10)) AS lines FROM (SELECT DISTINCT * FROM run_logs)),
time_texts AS (
    SELECT *, list_transform(
        list_filter(lines, lambda l: starts_with(l, 'EXECUTION_TIME:')),
        lambda l: {trim_sql("string_split(l, 'EXECUTION_TIME:')[2]")}) AS texts
    FROM printed),
logged AS (
    SELECT *, CASE WHEN exit_code = 0 THEN list_filter(
        texts,
        lambda t: regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(t AS DOUBLE)))[1]::DOUBLE END AS seconds
    FROM time_texts)"""
