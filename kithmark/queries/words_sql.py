"""DuckDB SQL equivalents of the queries in :mod:`kithmark.queries.words`."""

from kithmark.queries.shared_sql import WHITESPACE_CHARS, WORDS

_WORD_COUNT_CTES = f"""WITH {WORDS},
counts AS (SELECT word, count(*) AS occurrences FROM words GROUP BY word),
dataset_counts AS (SELECT dataset, word, count(*) AS occurrences FROM words GROUP BY ALL),
ascii_words AS (SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM corpus_lines),
pieces AS (SELECT unnest(string_split(replace(text, chr(10), ' '), ' ')) AS word FROM corpus_lines)"""

DATASET_SIZES = """
SELECT dataset, count(*) AS line_count, sum(strlen(coalesce(text, '')) + 1)::BIGINT AS size_bytes,
       size_bytes / 1048576 AS size_mib
FROM corpus_lines GROUP BY dataset"""

TUPLE_LINES = rf"""{_WORD_COUNT_CTES}
SELECT word, occurrences, '(' || CASE
    WHEN contains(word, '''') AND NOT contains(word, '"') THEN '"' || replace(word, '\', '\\') || '"'
    ELSE '''' || replace(replace(word, '\', '\\'), '''', '\''') || '''' END || ', ' || occurrences || ')' AS line
FROM counts"""

TAB_LINES = f"""{_WORD_COUNT_CTES}
SELECT word, count(*) AS occurrences, word || chr(9) || occurrences AS line FROM ascii_words GROUP BY word"""

SPACE_LINES = f"""{_WORD_COUNT_CTES}
SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY word) AS slot, word || ' ' || occurrences AS line
FROM pieces GROUP BY word"""

DATASET_WORD_COUNTS = f"{_WORD_COUNT_CTES} SELECT * FROM dataset_counts"

WORD_TOTALS = f"""{_WORD_COUNT_CTES}
SELECT word, count(*) AS occurrences, count(DISTINCT dataset) AS dataset_count FROM words GROUP BY word"""

DOCUMENT_WORD_COUNTS = f"""
SELECT source, word, count(*) AS occurrences, count(DISTINCT doc_id) AS document_count
FROM (SELECT doc_id, coalesce(source, '') AS source, unnest(regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+')) AS word
      FROM documents)
GROUP BY ALL"""

TOKENIZER_DISAGREEMENT = f"""{_WORD_COUNT_CTES}
SELECT word, count(*) FILTER (way = 1) AS unicode_count, count(*) FILTER (way = 2) AS ascii_count,
       count(*) FILTER (way = 3) AS space_count
FROM (SELECT word, 1 AS way FROM words UNION ALL SELECT word, 2 FROM ascii_words UNION ALL SELECT word, 3 FROM pieces)
GROUP BY word HAVING unicode_count <> ascii_count OR ascii_count <> space_count"""

NORMALIZED_WORD_COUNTS = rf"""{_WORD_COUNT_CTES}
SELECT folded AS word, sum(occurrences)::BIGINT AS occurrences, count(*) AS spellings
FROM (SELECT lower(regexp_replace(word, '^\pP+|\pP+$', '', 'g')) AS folded, occurrences FROM counts)
WHERE folded <> '' GROUP BY folded"""

TOP_WORDS = f"""{_WORD_COUNT_CTES}
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY occurrences DESC, word))::INT AS slot, word,
       occurrences, occurrences / sum(occurrences) OVER (PARTITION BY dataset) AS dataset_share,
       sum(occurrences) OVER (PARTITION BY word) / sum(occurrences) OVER () AS corpus_share
FROM dataset_counts QUALIFY slot <= 10"""

CORPUS_PROFILE = f"""{_WORD_COUNT_CTES},
lines AS (
    SELECT dataset, count(*) AS line_count,
           count(*) FILTER (text IS NULL OR NOT regexp_matches(text, '[^{WHITESPACE_CHARS}]')) AS blank_lines
    FROM corpus_lines GROUP BY dataset),
spread AS (SELECT *, count(*) OVER (PARTITION BY word) AS datasets FROM dataset_counts)
SELECT dataset, line_count, blank_lines, coalesce(sum(occurrences), 0)::BIGINT AS total_words,
       count(word) AS distinct_words, count(*) FILTER (occurrences = 1) AS single_words,
       count(*) FILTER (datasets = 1) AS exclusive_words
FROM lines LEFT JOIN spread USING (dataset) GROUP BY dataset, line_count, blank_lines"""

FREQUENCY_RANKS = f"""{_WORD_COUNT_CTES}
SELECT *, row_number() OVER by_rank AS slot, sum(occurrences) OVER by_rank / sum(occurrences) OVER () AS covered_share
FROM counts WINDOW by_rank AS (ORDER BY occurrences DESC, word)"""
