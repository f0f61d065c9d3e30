"""DuckDB reference queries for the results that can be expressed in SQL. Not designed to scale."""

from kithmark.llm.url_filter import UNWANTED_HOST_WORDS, UNWANTED_PATH_WORDS

URL_VERDICTS = f"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '(?s)://[^/?#]*(.*)', 1) AS rest
    FROM pages
),
sites(site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
),
by_site AS (
    SELECT page_id, site || prefix AS rule, verdict
    FROM parts JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
),
by_pattern AS (
    SELECT * FROM (
        SELECT page_id, '*^' || word || '^*' AS pattern
        FROM parts, unnest({list(UNWANTED_HOST_WORDS)}) AS words(word)
        WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
        UNION ALL
        SELECT page_id, '*/*^' || word || '^'
        FROM parts, unnest({list(UNWANTED_PATH_WORDS)}) AS words(word)
        WHERE starts_with(rest, '/') AND list_contains(regexp_extract_all(lower(rest), '[a-z0-9]+'), word)
    )
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(pattern) DESC, pattern DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(verdict, CASE WHEN by_pattern.pattern IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       CASE WHEN rule IS NULL THEN by_pattern.pattern END AS pattern
FROM parts LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN last_id END AS refers_to FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    JOIN sizes x ON x.doc_id = a.doc_id JOIN sizes y ON y.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
