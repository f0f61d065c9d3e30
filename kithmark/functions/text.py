"""Column expressions for trimming, tokenizing and normalizing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    when,
)

# Regex character class body matching Unicode White_Space plus the separators U+001C-U+001F.
# The named property matches about three times as fast as an explicit list of its code points.
WHITE_SPACE = r"\p{IsWhite_Space}\x1C-\x1F"
WHITE_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

TOKENIZERS = ("unicode", "ascii", "space")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE_CHARACTERS))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return ~coalesce(rlike(text, lit(f"[^{WHITE_SPACE}]")), lit(False))


def words(text: Column | str, tokenizer: str = "unicode") -> Column:
    """Tokenize text into an array of words. Null input yields null.

    ``unicode`` splits on runs of any whitespace. ``ascii`` splits on runs of space, tab, LF, CR
    and form feed. ``space`` splits on each individual space or LF and keeps empty tokens.
    """
    if tokenizer == "unicode":
        return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)
    if tokenizer == "ascii":
        return regexp_extract_all(text, lit(r"[^ \t\n\r\f]+"), 0)
    if tokenizer == "space":
        return split(replace(text, lit("\n"), lit(" ")), " ")
    raise ValueError(
        f"unknown tokenizer {tokenizer!r}; choose from {', '.join(TOKENIZERS)}"
    )


def fold(spelling: Column | str) -> Column:
    """Normalize a word by stripping leading and trailing punctuation and lowercasing it."""
    # The lookbehind ensures each run of punctuation is tried only once, so long runs match in linear time.
    return lower(regexp_replace(spelling, r"\A\p{P}+|(?<!\p{P})\p{P}++\z", ""))


def quoted(word: Column) -> Column:
    """Format a word as a Python string literal, leaving non-printable characters unescaped."""
    escaped = replace(word, lit("\\"), lit("\\\\"))
    double_quoted = concat(lit('"'), escaped, lit('"'))
    single_quoted = concat(lit("'"), replace(escaped, lit("'"), lit("\\'")), lit("'"))
    return when(word.contains("'") & ~word.contains('"'), double_quoted).otherwise(
        single_quoted
    )
