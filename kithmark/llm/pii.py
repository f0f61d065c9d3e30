"""PII detection using strict formats and context patterns bootstrapped from them. Uses only native Spark expressions.

Email addresses, IP addresses, card numbers and international phone numbers are the seeds. The words around each
candidate identifier form its lexical patterns, such as ``call _`` or ``account number _``. A pattern is trusted once
most of the distinct identifiers it matches are known PII. Its remaining identifiers are then marked as discovered,
and their confidence propagates to other patterns in the next iteration.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from kithmark.llm.expressions import let, text_or_empty
from kithmark.llm.spans import Detector, as_spans, find_matches, merge_and_sort_spans
from kithmark.plans.partitioning import skew_aware_join, estimate_task_count
from kithmark.plans.scratch import Saved, save

DISCOVERED_KIND = "identifier"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# A token containing a digit or an at sign, plus any trailing digit groups.
_IDENTIFIER = (
    r"(?<![\w@.%+/-])(?:\((?=[0-9]++\) ?[0-9]))?[A-Za-z._%+/-]*+[0-9@][\w@]*+"
    r"(?:[.%+/-]++[\w@]++|(?<=[0-9])(?:\) ?| \(?)[0-9]++)*+"
)
_SEPARATOR = r"[^\p{L}\p{N}\n.!?]{1,4}"
_CONTEXT_LENGTH = 64

# Standard normal quantile for a one-sided 97.5% confidence bound.
_Z_SCORE = 1.96


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


# Possessive quantifiers avoid regex stack overflows on long runs, and lookbehinds avoid rescanning a run.
SEED_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?>{_OCTET}(?:\.|$)){{4}}$"),
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how confidence propagates from the seeds."""

    steps: int = 3
    """Maximum number of pattern scoring iterations. Stops early once no new pattern is added."""
    min_confidence: float = 0.6
    """A pattern is trusted if the Wilson lower bound of its identifiers' mean confidence is at least this value."""
    decay: float = 0.9
    """A discovered identifier's confidence as a fraction of its best pattern's confidence. Seeds have confidence 1."""


def find_personal_data(
    documents: DataFrame,
    text: str = "text",
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each row, sorted by position.

    Every seed match is reported with its detector's kind. Other identifiers are reported with kind ``identifier``
    where they occur in a trusted pattern. Spans of different kinds may overlap, and spans with the same start offset
    follow the order of ``SEED_DETECTORS``.

    Null or empty text yields no spans, and long text is never truncated. Every input row produces a result, including
    rows with null or duplicate IDs, but duplicates add no evidence. Other columns are ignored. The text is read once
    and never shuffled, and identifiers are persisted only as hashes.
    """
    scanned = _scan(documents, text)
    trusted_patterns = _bootstrap_patterns(scanned, bootstrap)
    discovered_df = (
        skew_aware_join(
            _explode_mentions(scanned).filter(~col("is_seed")),
            trusted_patterns,
            ["pattern"],
            "left_semi",
        )
        .groupBy("row")
        .agg(collect_set(struct("start", "end")).alias("discovered"))
    )
    spans = merge_and_sort_spans(
        col("found.seeds"), as_spans(coalesce("discovered", array()), DISCOVERED_KIND)
    )
    return scanned.rows.join(discovered_df, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def learn_patterns(
    documents: DataFrame,
    text: str = "text",
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each trusted ``pattern`` with its ``confidence`` and count of distinct ``instances``, for review."""
    return _bootstrap_patterns(_scan(documents, text), bootstrap).rows


def _scan(documents: DataFrame, text: str) -> Saved:
    """Materialize a unique ``row`` key, ``doc_id``, and a ``found`` struct of ``seeds`` and identifier ``mentions``."""

    def scan_text(content: Column) -> Column:
        identifiers = F.filter(
            find_matches(content, _IDENTIFIER),
            lambda match: _is_candidate_identifier(match["value"]),
        )
        seeds = merge_and_sort_spans(
            *(detector.spans(content) for detector in SEED_DETECTORS)
        )
        return struct(
            seeds.alias("seeds"), transform(identifiers, _as_mention).alias("mentions")
        )

    # Prefilter: every regex requires a digit or an at sign, and most prose has neither.
    scan_result = let(
        when(text_or_empty(text).rlike("[0-9@]"), col(text)).otherwise(""), scan_text
    )
    scanned_df = documents.select(
        monotonically_increasing_id().alias("row"), "doc_id", scan_result.alias("found")
    )
    return save(scanned_df, edges=F.sum(size(flatten("found.mentions.patterns"))))


def _is_candidate_identifier(value: Column) -> Column:
    return (length(value) >= 6) & (
        value.contains("@") | (length(_extract_digits(value)) >= 4)
    )


def _as_mention(match: Column) -> Column:
    before = lower(right(match["before"], lit(_CONTEXT_LENGTH)))
    after = lower(left(match["after"], lit(_CONTEXT_LENGTH)))

    def extract_word(context: Column, pattern: str) -> Column:
        return get(regexp_extract_all(context, lit(pattern), 1), 0)

    def build_patterns(words: Column) -> Column:
        second_prev_word = words[0]
        prev_word = words[1]
        next_word = words[2]
        patterns = array(
            concat(prev_word, lit(" _")),
            concat(second_prev_word, lit(" "), prev_word, lit(" _")),
            concat(prev_word, lit(" _ "), next_word),
            concat(lit("_ "), next_word),
        )
        return F.filter(patterns, lambda pattern: pattern.isNotNull())

    context_words = array(
        extract_word(before, rf"(\p{{L}}++){_SEPARATOR}\p{{L}}++\.?{_SEPARATOR}\z"),
        extract_word(before, rf"(\p{{L}}++)\.?{_SEPARATOR}\z"),
        extract_word(after, rf"\A{_SEPARATOR}(\p{{L}}++)"),
    )
    return struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        xxhash64(lower(match["value"])).alias("instance"),
        reduce(
            operator.or_,
            (detector.occurs_in(match["value"]) for detector in SEED_DETECTORS),
        ).alias("is_seed"),
        let(context_words, build_patterns).alias("patterns"),
    )


def _explode_mentions(scanned: Saved) -> DataFrame:
    """Return one row per (mention, ``pattern``) pair."""
    mentions_df = scanned.rows.select("row", inline("found.mentions"))
    return mentions_df.withColumn("pattern", explode("patterns")).drop("patterns")


def _bootstrap_patterns(scanned: Saved, bootstrap: BootstrapConfig) -> Saved:
    """Find trusted patterns by alternately scoring patterns from their instances and instances from their patterns."""
    # The session's partition count is sized for the corpus, and the pattern-instance graph is much smaller.
    num_partitions = estimate_task_count(
        scanned.rows.sparkSession, scanned.measures["edges"] or 0
    )

    def coalesce_and_save(df: DataFrame) -> Saved:
        return save(df.coalesce(num_partitions))

    edges = coalesce_and_save(
        _explode_mentions(scanned).select("pattern", "instance", "is_seed").distinct()
    ).rows
    trusted_patterns = coalesce_and_save(
        _score_patterns(edges.withColumn("belief", lit(0.0)), bootstrap)
    )
    prev_count = 0
    for _ in range(bootstrap.steps - 1):
        if trusted_patterns.count == prev_count:
            break
        prev_count = trusted_patterns.count
        trusted_edges = skew_aware_join(
            edges.filter(~col("is_seed")), trusted_patterns, ["pattern"]
        )
        beliefs = coalesce_and_save(
            trusted_edges.groupBy("instance").agg(
                (F.max("confidence") * bootstrap.decay).alias("belief")
            )
        )
        trusted_patterns = coalesce_and_save(
            _score_patterns(
                skew_aware_join(edges, beliefs, ["instance"], "left"), bootstrap
            )
        )
    return trusted_patterns


def _score_patterns(edges: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    belief = when(col("is_seed"), 1.0).otherwise(coalesce("belief", lit(0.0)))
    mean = col("mean")
    count = col("instances").cast("double")
    margin = _Z_SCORE * sqrt(
        mean * (1 - mean) / count + _Z_SCORE**2 / (4 * count * count)
    )
    lower_bound = (mean + _Z_SCORE**2 / (2 * count) - margin) / (
        1 + _Z_SCORE**2 / count
    )
    return (
        edges.groupBy("pattern")
        .agg(avg(belief).alias("mean"), F.count("*").alias("instances"))
        .select("pattern", F.round(lower_bound, 9).alias("confidence"), "instances")
        .filter(col("confidence") >= bootstrap.min_confidence)
    )
