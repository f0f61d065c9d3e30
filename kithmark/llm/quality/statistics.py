"""Text statistics and the derived ratio features used by quality rules."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from kithmark.llm.expressions import let, text_or_empty, with_struct_fields

WINDOW_WORDS = 3

_WORD = r"[^\x20\x09-\x0D]+"

# Maps each feature name to its (numerator, denominator) count columns.
FEATURES = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add count columns computed over the full text, overwriting existing columns with the same names.

    Words are delimited by ASCII whitespace and lines by line feeds. Blank lines are ignored, and all counts are 0
    for null text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_lines``
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, ``n_digits`` and ``n_sentence_ends``
    - ``n_dup_lines``: lines that duplicate an earlier line
    - ``n_repeat_words``: words in any repeated trigram, including its first occurrence
    """
    content = text_or_empty(text)

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_lines": size(lines),
            "n_symbols": regexp_count(content, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(content, lit(r"\p{Lu}")),
            "n_digits": regexp_count(content, lit("[0-9]")),
            "n_sentence_ends": regexp_count(content, lit("[.!?]+")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(content, lit(_WORD), 0)
    non_blank_lines = F.filter(split(content, "\n"), lambda line: line.rlike(_WORD))
    return with_struct_fields(
        df,
        let(
            all_words,
            lambda words: let(
                non_blank_lines, lambda lines: compute_counts(words, lines)
            ),
        ),
    )


def feature(name: str) -> Column:
    """Compute one of ``FEATURES`` from the :func:`with_statistics` columns. Evaluates to 0 for text with no words."""
    numerator, denominator = FEATURES[name]
    return col(numerator) / (greatest(denominator, lit(1)) if denominator else 1)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting integers is much faster than sorting strings, so only n-grams with equal hashes are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))
    packed_keys = transform(
        start_words, lambda _, start: shiftleft(xxhash64(*get_ngram(start)), 32) + start
    )
    candidate_keys = _filter_duplicate_keys(
        packed_keys, lambda key: shiftright(key, 32)
    )
    repeated_ngrams = _filter_duplicate_keys(
        transform(candidate_keys, resolve_ngram), lambda ngram: ngram["text"]
    )
    positions = transform(
        repeated_ngrams,
        lambda ngram: sequence(ngram["start"], ngram["start"] + WINDOW_WORDS - 1),
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items with equal keys must be adjacent after sorting."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def has_same_key(item: Column, index: Column) -> Column:
            return key(item) == key(get(sorted_items, index))

        return F.filter(
            sorted_items,
            lambda item, index: has_same_key(item, index - 1)
            | has_same_key(item, index + 1),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
