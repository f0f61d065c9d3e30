"""DuckDB SQL equivalents of the queries in :mod:`kithmark.queries.runs`."""

from kithmark.queries.shared_sql import LOGGED_RUNS, TIMED_RUNS, trim_sql

_TIMING_AGGREGATES = """avg(seconds) AS mean, median(seconds) AS median, stddev_pop(seconds) AS std,
       min(seconds) AS min, max(seconds) AS max"""

_RUN_FILE_CTES = """
arrays AS (
    SELECT file_id, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
    FROM run_files),
objects AS (
    SELECT file_id, generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS item FROM arrays
    WHERE len(list_filter(items, lambda i: json_type(i) IS DISTINCT FROM 'OBJECT')) = 0),
fields AS (SELECT file_id, record_no, f.id AS place, f.key, f.type, f.value ->> '$' AS text
           FROM objects, json_each(item) f),
last_fields AS (
    SELECT * FROM fields QUALIFY row_number() OVER (PARTITION BY file_id, record_no, key ORDER BY place DESC) = 1),
filed AS (
    SELECT file_id, record_no,
           max(text) FILTER (key = 'dataset' AND type = 'VARCHAR') AS dataset,
           max(text) FILTER (key = 'method' AND type = 'VARCHAR') AS method,
           try_cast(max(text) FILTER (key = 'iteration' AND type IN ('BIGINT', 'UBIGINT')) AS INT) AS iteration,
           (max(text) FILTER (key = 'execution_time_seconds' AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE')))::DOUBLE
               AS execution_time_seconds,
           (max(text) FILTER (key = 'success' AND type = 'BOOLEAN'))::BOOLEAN AS success
    FROM objects LEFT JOIN last_fields USING (file_id, record_no) GROUP BY ALL)"""

RUN_RECORDS = f"""WITH {LOGGED_RUNS}
SELECT run_id, dataset, method, iteration, coalesce(seconds, 0) AS execution_time_seconds,
       seconds IS NOT NULL AS success
FROM logged"""

METHOD_SUMMARY = f"""WITH {_RUN_FILE_CTES}
SELECT method, {_TIMING_AGGREGATES} FROM (SELECT *, execution_time_seconds AS seconds FROM filed)
WHERE success AND method IS NOT NULL AND isfinite(seconds) GROUP BY method"""

BENCHMARK_REPORT = f"""WITH {LOGGED_RUNS}
SELECT method, count(*) AS total, count(seconds) AS successful, total - successful AS failed, {_TIMING_AGGREGATES}
FROM logged GROUP BY method"""

RUN_FILE_RECORDS = f"WITH {_RUN_FILE_CTES} SELECT * FROM filed"

LATEST_ATTEMPTS = """
SELECT campaign_id, dataset, method, iteration, run_id,
       CASE WHEN isfinite(execution_time_seconds) THEN execution_time_seconds END AS execution_time_seconds,
       coalesce(success, false) AS success, count(*) OVER planned AS attempts
FROM run_records WINDOW planned AS (PARTITION BY campaign_id, dataset, method, iteration)
QUALIFY row_number() OVER (planned ORDER BY finished_at DESC, run_id DESC) = 1"""

FAILURE_EXCERPTS = f"""WITH {LOGGED_RUNS}
SELECT run_id, generate_subscripts(lines[:10], 1)::INT AS line_no, dataset, method, unnest(lines[:10]) AS line
FROM logged WHERE seconds IS NULL AND output <> ''"""

FAILURE_CAUSES = f"""WITH {LOGGED_RUNS},
causes AS (
    SELECT method, run_id, seconds, count(*) OVER (PARTITION BY method) AS runs, CASE
        WHEN exit_code IS NULL THEN 'no_exit_code'
        WHEN exit_code <> 0 THEN 'exit_' || exit_code
        WHEN coalesce({trim_sql('output')}, '') = '' THEN 'no_output'
        ELSE 'no_time' END AS cause
    FROM logged)
SELECT method, cause, count(*) AS failures, failures / max(runs) AS share, min(run_id) AS first_run_id
FROM causes WHERE seconds IS NULL GROUP BY method, cause"""

OUTCOME_COUNTS = """
SELECT count(*) AS total, count(*) FILTER (success) AS successful, total - successful AS failed FROM run_records"""

METHOD_AVERAGES = f"""WITH {TIMED_RUNS}
SELECT method, count(*) AS runs, avg(seconds) AS mean_seconds FROM timed GROUP BY method"""

STORED_RUN_SUMMARY = (
    f"WITH {TIMED_RUNS} SELECT method, {_TIMING_AGGREGATES} FROM timed GROUP BY method"
)

_BOX_PLOTS = """WITH
boxes AS (
    SELECT method, quantile_cont(seconds, 0.25) AS q1, median(seconds) AS median, quantile_cont(seconds, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM timed GROUP BY method)
SELECT method, count(*) AS runs, q1, median, q3, least(q1, min(seconds) FILTER (seconds >= low)) AS whisker_low,
       greatest(q3, max(seconds) FILTER (seconds <= high)) AS whisker_high,
       count(*) FILTER (seconds < low OR seconds > high) AS outliers
FROM timed JOIN boxes USING (method) GROUP BY method, q1, median, q3"""

DISTRIBUTION = f"WITH {TIMED_RUNS} FROM ({_BOX_PLOTS})"

_RUN_FILE_TIMING_CTES = f"""{_RUN_FILE_CTES},
timed AS (
    SELECT *, execution_time_seconds AS seconds FROM filed
    WHERE success AND method IS NOT NULL AND isfinite(seconds))"""

RESULT_COMPARISON = f"""WITH {_RUN_FILE_TIMING_CTES},
means AS (
    SELECT dataset, method, count(*) AS runs, avg(seconds) AS mean_seconds FROM timed WHERE dataset IS NOT NULL
    GROUP BY ALL)
SELECT means.*, plots.* EXCLUDE (method, runs) FROM means JOIN ({_BOX_PLOTS}) plots USING (method)"""

COMBINED_RUN_SUMMARY = f"""WITH {_RUN_FILE_TIMING_CTES}, {LOGGED_RUNS}
SELECT method, count(*) FILTER (is_new) AS new_runs, count(*) FILTER (NOT is_new) AS earlier_runs, {_TIMING_AGGREGATES}
FROM (SELECT method, seconds, true AS is_new FROM logged UNION ALL SELECT method, seconds, false FROM timed)
WHERE seconds IS NOT NULL GROUP BY method"""

OUTLIERS = f"""WITH {TIMED_RUNS},
boxes AS (
    SELECT dataset, method, quantile_cont(seconds, 0.25) AS q1, quantile_cont(seconds, 0.75) AS q3,
           1.5 * (q3 - q1) + 1e-9 AS margin
    FROM timed GROUP BY dataset, method)
SELECT run_id, dataset, method, execution_time_seconds, q1, q3,
       CASE WHEN seconds > q3 THEN 'slow' ELSE 'fast' END AS side
FROM timed JOIN boxes USING (dataset, method) WHERE seconds > q3 + margin OR seconds < q1 - margin"""

DATASET_MATRIX = f"""WITH {TIMED_RUNS}
SELECT dataset, (row_number() OVER (ORDER BY dataset))::INT AS slot,
       coalesce(avg(seconds) FILTER (method = 'hadoop'), 0) AS hadoop_seconds,
       coalesce(avg(seconds) FILTER (method = 'spark'), 0) AS spark_seconds,
       coalesce(avg(seconds) FILTER (method = 'linux'), 0) AS linux_seconds
FROM timed GROUP BY dataset"""

SPEEDUPS = f"""WITH means AS ({METHOD_AVERAGES})
SELECT m.method, b.method AS baseline, b.mean_seconds / nullif(m.mean_seconds, 0) AS speedup
FROM means m JOIN means b ON m.method <> b.method"""

FASTEST_METHODS = f"""WITH {TIMED_RUNS},
means AS (SELECT dataset, method, avg(seconds) AS mean_seconds FROM timed GROUP BY ALL)
SELECT dataset, method, mean_seconds, lead(method) OVER by_speed AS runner_up,
       lead(mean_seconds) OVER by_speed / nullif(mean_seconds, 0) AS speedup
FROM means WINDOW by_speed AS (PARTITION BY dataset ORDER BY round(mean_seconds, 6), method)
QUALIFY row_number() OVER by_speed = 1"""

SIZE_CLASSES = f"""WITH {TIMED_RUNS}
SELECT CASE WHEN mib IS NULL THEN 'unknown' WHEN mib < 100 THEN 'small' WHEN mib <= 1024 THEN 'medium' ELSE 'large' END
           AS size_class,
       method, count(*) AS runs, avg(seconds) AS mean_seconds, sum(mib) / nullif(sum(seconds), 0) AS mib_per_second
FROM timed LEFT JOIN (SELECT dataset, size_bytes / 1048576 AS mib FROM dataset_catalog) USING (dataset)
GROUP BY ALL"""

MISSING_RUNS = """WITH
planned AS (
    SELECT * FROM (SELECT DISTINCT campaign_id, dataset FROM run_records),
        (VALUES ('hadoop'), ('spark'), ('linux')) m(method), (VALUES (1), (2), (3)) i(iteration))
SELECT campaign_id, dataset, method, iteration, count(run_id) AS attempts
FROM planned LEFT JOIN run_records USING (campaign_id, dataset, method, iteration)
GROUP BY ALL HAVING count(*) FILTER (success) = 0"""

SLOWDOWNS = f"""WITH {TIMED_RUNS},
compared AS (
    SELECT *, avg(seconds) OVER previous AS baseline_seconds, count(*) OVER previous AS history FROM timed
    WINDOW previous AS (PARTITION BY dataset, method ORDER BY finished_at, run_id
                        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT run_id, dataset, method, baseline_seconds, seconds / baseline_seconds AS slowdown
FROM compared WHERE history = 10 AND baseline_seconds > 0 AND round(slowdown, 6) > 1.5"""

WARM_UP_EFFECT = f"""WITH {TIMED_RUNS},
firsts AS (SELECT campaign_id, dataset, method, avg(seconds) AS cold FROM timed WHERE iteration = 1 GROUP BY ALL),
laters AS (SELECT campaign_id, dataset, method, avg(seconds) AS warm FROM timed WHERE iteration > 1 GROUP BY ALL)
SELECT method, count(*) AS series, avg(cold) AS first_seconds, avg(warm) AS later_seconds,
       count(*) FILTER (cold - warm > 1e-9) AS slower_first
FROM firsts JOIN laters USING (campaign_id, dataset, method) GROUP BY method"""

RUN_TIME_REGRESSION = f"""WITH {TIMED_RUNS}
SELECT method, count(*) AS runs, regr_intercept(seconds, mib) AS overhead_seconds,
       regr_slope(seconds, mib) AS seconds_per_mib,
       CASE WHEN count(DISTINCT seconds) > 1 THEN regr_r2(seconds, mib) END AS r_squared
FROM timed JOIN (SELECT dataset, size_bytes / 1048576 AS mib FROM dataset_catalog) USING (dataset)
WHERE mib IS NOT NULL GROUP BY method HAVING count(DISTINCT mib) > 1"""

BREAK_EVEN_SIZES = f"""WITH lines AS MATERIALIZED ({RUN_TIME_REGRESSION}),
quickest AS (SELECT * FROM lines ORDER BY overhead_seconds, seconds_per_mib, method LIMIT 1)
SELECT l.method, q.method AS baseline,
       CASE WHEN l.seconds_per_mib < q.seconds_per_mib
            THEN (l.overhead_seconds - q.overhead_seconds) / (q.seconds_per_mib - l.seconds_per_mib)
       END AS break_even_mib
FROM lines l JOIN quickest q ON l.method <> q.method"""

TIME_REMAINING = f"""WITH lines AS ({RUN_TIME_REGRESSION}), missing AS ({MISSING_RUNS}),
predicted AS (
    SELECT campaign_id, overhead_seconds + seconds_per_mib * size_bytes / 1048576 AS seconds
    FROM missing LEFT JOIN dataset_catalog USING (dataset) LEFT JOIN lines USING (method))
SELECT campaign_id, count(*) AS missing_runs, count(*) - count(seconds) AS unpredicted_runs,
       coalesce(sum(seconds) FILTER (seconds > 0), 0) AS remaining_seconds
FROM predicted GROUP BY campaign_id"""
