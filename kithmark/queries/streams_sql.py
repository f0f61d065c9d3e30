"""DuckDB SQL equivalents of the queries in :mod:`kithmark.queries.streams`."""

from kithmark.queries.shared_sql import (
    LATEST_UPDATES,
    LOGGED_RUNS,
    PARSED_LINES,
    UPDATED_LISTS,
    WORDS,
    array_join_sql,
    build_scoring_ctes,
)

WORD_COUNTS = (
    f"WITH {WORDS} SELECT word, count(*) AS occurrences FROM words GROUP BY word"
)

CANDIDATE_PAIRS = (
    f"WITH {PARSED_LINES}, {build_scoring_ctes('parsed')} SELECT * FROM pairs"
)

LATEST_LISTS = f"""WITH {LATEST_UPDATES}
SELECT user_id, update_id, {array_join_sql('friends')} AS friends FROM latest WHERE latest.friends IS NOT NULL"""

UPDATED_RECOMMENDATIONS = (
    f"WITH {UPDATED_LISTS}, {build_scoring_ctes('updated')} SELECT * FROM recommended"
)

CAMPAIGN_PROGRESS = f"""WITH {LOGGED_RUNS}
SELECT campaign_id, count(*) AS total, count(seconds) AS successful, total - successful AS failed,
       coalesce(sum(seconds), 0) AS total_seconds
FROM logged GROUP BY campaign_id"""

DAILY_STATISTICS = """
SELECT finished_at::DATE AS run_date, method, count(*) AS total, count(*) FILTER (success IS NOT TRUE) AS failed,
       avg(seconds) AS mean_seconds, stddev_pop(seconds) AS std_seconds, max(seconds) AS max_seconds
FROM (SELECT *, CASE WHEN success AND isfinite(execution_time_seconds) THEN execution_time_seconds END AS seconds
      FROM run_records)
GROUP BY ALL"""

FAILURE_STREAKS = """WITH
placed AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY finished_at, run_id) AS place FROM run_records),
failed AS (
    SELECT *, place - row_number() OVER (PARTITION BY campaign_id ORDER BY place) AS streak
    FROM placed WHERE success IS NOT TRUE)
SELECT campaign_id, arg_min(run_id, place) AS first_run_id, arg_max(run_id, place) AS last_run_id, count(*) AS failures
FROM failed GROUP BY campaign_id, streak HAVING failures >= 3"""
