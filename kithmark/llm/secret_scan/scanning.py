"""Detect and redact secrets using thresholds calibrated on the corpus."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    floor,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)

from kithmark.llm.expressions import let, text_or_empty
from kithmark.llm.secret_scan.randomness import (
    run_randomness_tests,
    combine_p_values,
    infer_encoding,
)
from kithmark.llm.spans import (
    Detector,
    as_spans,
    find_matches,
    merge_and_sort_spans,
    redact,
)

_log = logging.getLogger(__name__)

RANDOM_KIND = "random"
FALSE_DISCOVERY_RATE = 0.05

_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""

FORMATS = (
    Detector(
        "assign",
        _ASSIGNMENT,
        lambda value: length(regexp_extract(value, _ASSIGNMENT, 1)) >= 6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)

# A run of at least 20 characters from the supported alphabets, plus optional padding.
_CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"

# Word or number segments ending in _ or -, such as sk_live_, followed by a body long enough to test on its own.
_PREFIX = r"\A(?:[A-Z]*+[a-z]*+[0-9]*+[_-])++(?=.{16})"

# Candidate p-value thresholds for reporting a stratum's tokens. Nearly all tokens above the highest are random.
_P_VALUE_LEVELS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.5)
_MAX_LENGTH_CLASS = 16


def calibrate(
    rows: DataFrame, text: str = "text", target_fdr: float = FALSE_DISCOVERY_RATE
) -> dict[str, float]:
    """Return the minimum p-value to report for each token stratum, aiming for a false discovery rate of ``target_fdr``.

    A stratum is an encoding and a length bucket, with two buckets per doubling in length. Prefixed tokens have separate
    strata. Shorter words and names pass the randomness tests more often, so each stratum needs its own threshold.
    Random tokens have uniform p-values, so the count above 0.5 estimates how many random tokens fall below it, and
    any excess is treated as false positives (Storey, 2002). The estimate uses only proportions, not absolute counts.

    A threshold ``t`` misses roughly that fraction of the stratum's keys, so it is raised only when the excluded tokens
    are mostly false positives. A warning is logged for each stratum where the threshold is raised or no threshold
    helps. Tokens are deduplicated across the corpus. At most a few hundred counts per encoding are collected to the
    driver.
    """
    candidates = F.filter(
        regexp_extract_all(text_or_empty(text), lit(_CANDIDATE), 0),
        _has_mixed_character_classes,
    )
    tokens_df = (
        rows.select(explode_outer(candidates).alias("token")).dropna().distinct()
    )
    tokens_df = tokens_df.select(inline(array(_score_candidate(col("token")))))
    p_value_bin = (
        size(
            F.filter(
                lit(list(_P_VALUE_LEVELS)), lambda threshold: col("p") >= threshold
            )
        )
        - 1
    )
    histograms: dict[str, list[int]] = defaultdict(lambda: [0] * len(_P_VALUE_LEVELS))
    for stratum, bin_index, count in (
        tokens_df.groupBy("stratum", p_value_bin).count().collect()
    ):
        if bin_index >= 0:
            histograms[stratum][bin_index] = count
    return {
        stratum: _select_fdr_threshold(stratum, counts, target_fdr)
        for stratum, counts in histograms.items()
    }


def find_secrets(
    rows: DataFrame, text: str = "text", thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Add a ``spans`` column with all ``FORMATS`` matches and tokens of kind ``random``, sorted by position.

    A token is classified as random if its combined p-value is at least its stratum's threshold. A prefix such as
    ``sk_live_`` is excluded from the tests but included in the span. If ``thresholds`` is None, they are calibrated in
    an initial pass over the data; an empty mapping applies the lowest threshold to every stratum. Spans of different
    kinds may overlap, and spans with the same start offset follow the order of ``FORMATS``.

    Null or empty text yields no spans, and long text is never truncated. All rows are preserved, including
    duplicates, and an existing ``spans`` column is overwritten. The text is never shuffled.
    """
    return rows.withColumn("spans", _secret_spans(rows, text, thresholds))


def redact_secrets(
    rows: DataFrame,
    text: str = "text",
    thresholds: Mapping[str, float] | None = None,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace every span detected by :func:`find_secrets` with ``marker``. Text without secrets is unchanged."""
    redacted = let(
        _secret_spans(rows, text, thresholds),
        lambda spans: redact(col(text), spans, marker),
    )
    return rows.withColumn(text, redacted)


def _secret_spans(
    rows: DataFrame, text: str, thresholds: Mapping[str, float] | None
) -> Column:
    resolved_thresholds = {
        "": _P_VALUE_LEVELS[0],
        **(calibrate(rows, text) if thresholds is None else thresholds),
    }
    threshold_by_stratum = map_from_arrays(
        lit(list(resolved_thresholds)), lit(list(resolved_thresholds.values()))
    )

    def meets_threshold(score: Column) -> Column:
        return score["p"] >= coalesce(
            threshold_by_stratum[score["stratum"]], lit(_P_VALUE_LEVELS[0])
        )

    def scan_text(content: Column) -> Column:
        candidates = F.filter(
            find_matches(content, _CANDIDATE),
            lambda match: _has_mixed_character_classes(match["value"]),
        )
        random_matches = F.filter(
            candidates,
            lambda match: let(_score_candidate(match["value"]), meets_threshold),
        )
        return merge_and_sort_spans(
            *(detector.spans(content) for detector in FORMATS),
            as_spans(random_matches, RANDOM_KIND)
        )

    return let(text_or_empty(text), scan_text)


def _has_mixed_character_classes(token: Column) -> Column:
    """Check for at least two of digits, non-initial uppercase and lowercase, to exclude numbers and plain words."""
    return (
        sum(
            token.rlike(pattern).cast("int") for pattern in ("[0-9]", ".[A-Z]", "[a-z]")
        )
        >= 2
    )


def _strip_prefix(token: Column) -> Column:
    """Strip the token's prefix, unless the remainder is a number or a plain word."""
    return let(
        regexp_replace(token, _PREFIX, ""),
        lambda body: when(_has_mixed_character_classes(body), body).otherwise(token),
    )


def _score_candidate(padded_token: Column) -> Column:
    """Return a candidate's ``stratum`` and the combined p-value ``p`` of its body, or null if no encoding matches."""

    def build_score(token: Column, body: Column, encoding: Column) -> Column:
        length_bucket = least(
            floor(log2(F.pow(length(body), 2) + 0.5)), lit(_MAX_LENGTH_CLASS)
        )
        stratum = concat_ws(
            "/", encoding, length_bucket, when(body != token, "prefixed")
        )
        p_value = combine_p_values(run_randomness_tests(body, encoding))
        return when(
            encoding.isNotNull(), struct(stratum.alias("stratum"), p_value.alias("p"))
        )

    def score_token(token: Column) -> Column:
        return let(
            _strip_prefix(token),
            lambda body: let(
                infer_encoding(body), lambda e: build_score(token, body, e)
            ),
        )

    return let(btrim(padded_token, lit("=")), score_token)


def _select_fdr_threshold(
    stratum: str, counts: Sequence[int], target_fdr: float
) -> float:
    """Select a stratum's p-value threshold from ``counts``, its histogram over the ``_P_VALUE_LEVELS`` bins.

    Return the first threshold that meets ``target_fdr``, or where moving to the next would drop at least as many keys
    as false positives. If there is none, fall back to the lowest threshold to avoid losing recall for an unreachable
    target.
    """
    proportions = [count / sum(counts) for count in counts]
    key_density = proportions[-1] / (1 - _P_VALUE_LEVELS[-1])
    for bin_index, (threshold, next_threshold) in enumerate(pairwise(_P_VALUE_LEVELS)):
        reported = sum(proportions[bin_index:])
        false_positives = reported - key_density * (1 - threshold)
        if key_density and (
            false_positives <= target_fdr * reported
            or proportions[bin_index] <= 2 * key_density * (next_threshold - threshold)
        ):
            if bin_index:
                message = "%s: threshold %g misses about that share of keys; an estimated %.0f%% of reports are false"
                _log.warning(
                    message,
                    stratum,
                    threshold,
                    100 * max(false_positives, 0) / reported,
                )
            return threshold
    _log.warning(
        "%s: no threshold separates keys from other tokens, so the lowest applies",
        stratum,
    )
    return _P_VALUE_LEVELS[0]
