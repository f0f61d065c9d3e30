"""Tests for known secret formats against reference regexes, and for randomness-based detection. All keys are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from kithmark.llm import queries
from kithmark.llm.secret_scan import calibrate, find_secrets, redact_secrets
from kithmark.llm.secret_scan.randomness import (
    ALPHABETS,
    run_randomness_tests,
    combine_p_values,
    infer_encoding,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

FORMATS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NAME_PARTS = "get set user account manager factory request handler index value buffer stream config table row".split()


def find_known_secrets(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def keys(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(f"{encoding}{length}")
    return ["".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(count)]


def get_flagged_tokens(spark, tokens: list[str], **options) -> set[str]:
    rows = find_secrets(
        make_documents(spark, [f"é {token}." for token in tokens]), **options
    ).collect()
    return {
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "random"
    }


def test_known_formats_match_reference_regexes(spark):
    fragments = [
        *"=: \"'é😀\nſ",
        "token",
        "PassWord",
        "apikey",
        "API_KEY",
        "ecret",
        "abc",
    ]
    fragments += ["AKIA", "QWERTY12", "0123456789ab"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "to\u212aen=abcdefg",
    ]
    result_df = find_secrets(
        with_conflicting_columns(make_documents(spark, texts), "spans", "token")
    )
    assert_no_python_udfs(result_df)
    spans_by_doc = {
        row.doc_id: [tuple(span) for span in row.spans if span.kind != "random"]
        for row in result_df.collect()
    }
    assert spans_by_doc == {
        doc_id: find_known_secrets(text) for doc_id, text in enumerate(texts)
    }
    assert {span[0] for spans in spans_by_doc.values() for span in spans} == set(
        FORMATS
    )


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    tokens = [token for encoding in ALPHABETS for token in keys(encoding, 400, 100)]
    text_col = col("text")
    rows = (
        make_documents(spark, tokens)
        .select(
            infer_encoding(text_col),
            combine_p_values(run_randomness_tests(text_col, infer_encoding(text_col))),
        )
        .collect()
    )
    assert Counter(encoding for encoding, _ in rows) == dict.fromkeys(ALPHABETS, 100)
    for alpha in (0.05, 0.25, 0.5, 0.9):
        assert sum(p < alpha for _, p in rows) / len(rows) == pytest.approx(
            alpha, abs=0.05
        )


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = [
        "abcdef" * 8,
        "0f0a" * 12,
        "0123456789abcdef" * 4,
        "08192a3b4c5d6e7f" * 4,
        "0000787878ffff878787" * 5,
    ]
    p_values_df = make_documents(spark, tokens).select(
        "doc_id", run_randomness_tests(col("text"), lit("hex")).alias("p")
    )
    letters_only, few_symbols, ascending, alternating, autocorrelated = (
        row.p for row in sorted(p_values_df.collect())
    )
    assert letters_only.classes < 1e-6 and few_symbols.symbols < 1e-6
    assert min(ascending.classes, ascending.symbols) > 0.9 and alternating.runs < 1e-6
    assert autocorrelated.runs > 0.1 and autocorrelated.serial < 1e-6
    assert ascending.runs == pytest.approx(
        math.erfc((63 - 2 * 7) / math.sqrt(2 * 63)), rel=0.005
    )


def test_flags_random_keys_but_not_words_or_identifiers(spark):
    random_keys = [
        key
        for encoding in ALPHABETS
        for length in (22, 32, 64)
        for key in keys(encoding, length, 20)
    ]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "src/main/java/org/example/Service2",
        "how-to-bake-bread-in-10-minutes",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "31415926535897932384626433",
        "a1" * 20,
    ]
    flagged = get_flagged_tokens(spark, random_keys + non_secrets)
    assert len(flagged) >= 0.95 * len(random_keys) and flagged <= set(random_keys)


def test_key_like_identifiers_raise_threshold_only_for_their_length_bucket(spark):
    rng = random.Random(3)
    # Simulate generated identifiers: a word prefix followed by random characters.
    identifiers = [
        (rng.choice(NAME_PARTS) + rng.choice(NAME_PARTS) + key)[:21]
        for key in keys("base62", 18, 1500)
    ]
    short_keys = keys("base62", 21, 300)
    long_keys = keys("base62", 64, 300)
    thresholds = calibrate(make_documents(spark, identifiers + short_keys + long_keys))
    assert thresholds["base62/8"] > thresholds["base62/12"] == 0.001
    flagged_default, flagged_calibrated = (
        get_flagged_tokens(
            spark, identifiers + short_keys + long_keys, thresholds=overrides
        )
        for overrides in ({}, thresholds)
    )
    assert len(flagged_calibrated & set(identifiers)) < 0.3 * len(
        flagged_default & set(identifiers)
    )
    assert flagged_calibrated & set(long_keys) == flagged_default & set(long_keys)


@pytest.mark.parametrize("count", [100, 3000])
def test_prefixed_keys_are_fully_matched_at_any_corpus_size(spark, count):
    # Fake keys in the formats issued by real services.
    key_formats = [
        ("sk_live_", "base62", 24),
        ("sk_test_", "base62", 24),
        ("key-v1-", "hex", 32),
    ]
    key_sets = [
        {prefix + key for key in keys(encoding, length, count)}
        for prefix, encoding, length in key_formats
    ]
    non_secrets = ["version_2_internationalization", "a1-" * 50_000]
    flagged = get_flagged_tokens(
        spark, [*non_secrets, *(key for key_set in key_sets for key in key_set)]
    )
    assert all(len(flagged & key_set) >= 0.97 * count for key_set in key_sets)
    assert flagged <= set().union(*key_sets)


def test_thresholds_are_independent_of_corpus_size(spark):
    # Fake keys and identifiers. Padding creates distinct tokens with identical p-values.
    tokens = keys("base62", 21, 150) + [
        "getuser" + key for key in keys("base62", 14, 150)
    ]
    padded_tokens = [token + padding for token in tokens for padding in ("", "=", "==")]
    assert calibrate(make_documents(spark, tokens)) == calibrate(
        make_documents(spark, padded_tokens)
    )


def test_calibration_falls_back_to_default_when_no_threshold_qualifies(spark, caplog):
    # Fake keys, excluding the high p-values used to estimate the proportion of random tokens.
    p_value = combine_p_values(run_randomness_tests(col("text"), lit("base62")))
    docs_df = make_documents(spark, keys("base62", 64, 300)).filter(p_value < 0.5)
    assert calibrate(docs_df) == {"base62/12": 0.001}
    assert "base62/12: no threshold" in caplog.text


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key, n_repeats = keys("hex", 40, 1)[0], 5_000
    texts = [
        *EDGE_CASE_TEXTS,
        f"\ufeff😀 token = {key}\ufeffand {key}",
        f"é secret=abcdefg {generate_text(1, 9)}\n" * n_repeats,
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "spans")
    result_df = redact_secrets(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [
        *EDGE_CASE_TEXTS,
        "\ufeff😀 [SECRET]\ufeffand [SECRET]",
        f"é [SECRET] {generate_text(1, 9)}\n" * n_repeats,
    ]
    assert [row.text for row in sorted(result_df.collect())] == expected


def test_very_long_tokens_are_tested_without_truncation(spark):
    blob = keys("base64", 300_000, 1)[0]
    assert get_flagged_tokens(spark, [blob + "==", blob[:200_000] + "A" * 100_000]) == {
        blob + "=="
    }


def test_exposed_secrets_reports_counts_and_digest_of_known_formats(spark, medium_dir):
    rows_by_doc = {
        row.doc_id: row for row in queries.exposed_secrets(spark, medium_dir).collect()
    }
    for document in read_table_rows(medium_dir, "documents"):
        row, expected_spans = rows_by_doc.pop(document["doc_id"]), find_known_secrets(
            document["text"]
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in expected_spans) for kind in FORMATS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join(":".join(map(str, s)) for s in expected_spans).encode()
            ).hexdigest()
        )
        assert "random" not in row.spans or "token" in document["text"].lower()
    assert not rows_by_doc
