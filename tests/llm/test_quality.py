"""Tests for text quality statistics against a reference implementation, and for rules learned from labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from kithmark.llm import queries
from kithmark.llm.quality import (
    Condition,
    DecisionList,
    Rule,
    judge_quality,
    learn_quality_rules,
)
from kithmark.llm.quality.decision_list import learn_decision_list
from kithmark.llm.tables import load
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents,
    get_physical_plan,
    generate_text,
    read_table_rows,
    table,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_statistics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "😀", "#|", "\r\n", "\n", "\x0b", "\xa0", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(400)]
    half_repeated_text = " ".join(map(str, [*range(15), *range(100, 130), *range(15)]))
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        half_repeated_text,
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 100_000),
        "x " * 100_000,
    ]
    result_df = judge_quality(
        with_conflicting_columns(
            make_documents(spark, texts), "n_words", "kept", "rule"
        ),
        DecisionList(()),
    )
    assert_no_python_udfs(result_df)
    assert get_physical_plan(result_df).count("sort_array") <= 2
    actual = [
        tuple(row)
        for row in result_df.select("doc_id", *BASE_COLUMNS, "kept").collect()
    ]
    expected = [
        (doc_id, *stats, not stats[-1])
        for doc_id, stats in enumerate(map(base_statistics, texts))
    ]
    assert sorted(actual) == expected


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in ("a", "b", "c", "noise")}
    is_bad = (features["a"] > 0.7) & (features["b"] <= 0.5) | (features["c"] <= 0.05)
    rules = learn_decision_list(features, is_bad ^ (rng.random(6000) < 0.02)).rules
    learned_conditions = [
        sorted((c.feature, c.above, round(c.threshold, 2)) for c in rule.conditions)
        for rule in rules
    ]
    assert learned_conditions == [
        [("a", True, 0.7), ("b", False, 0.5)],
        [("c", False, 0.05)],
    ]


@pytest.mark.parametrize(
    "is_bad", [[], [True] * 9, [False] * 9, [True, False] * 5], ids=str
)
def test_constant_features_produce_no_rules(is_bad):
    assert learn_decision_list(
        {"a": np.ones(len(is_bad))}, np.array(is_bad, bool)
    ) == DecisionList(())


def test_first_matching_rule_takes_precedence(spark):
    specific_rule = Rule((Condition("a", True, 1), Condition("b", False, 2)))
    general_rule = Rule((Condition("a", True, 0.5),))
    rules = DecisionList((specific_rule, general_rule))
    result_df = table(
        spark, "a int, b int", [(0, 0), (1, 2), (2, 2), (2, 3)]
    ).withColumn("rule", rules.first_fit())
    assert [row.rule for row in sorted(result_df.collect())] == [
        None,
        "a > 0.5",
        "a > 1 AND b <= 2",
        "a > 0.5",
    ]


def test_rule_learning_handles_dirty_labels_and_respects_max_examples(spark):
    texts = [
        generate_text(n, 80).upper() if n % 3 == 0 else generate_text(n, 80)
        for n in range(120)
    ]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(120)),
        (1, None),
        (None, 0),
        (2, 1),
        (120, 0),
    ]
    docs_df = make_documents(spark, [*texts, None])
    decision_list = learn_quality_rules(
        docs_df, table(spark, "doc_id long, quality int", labels), max_examples=60
    )
    assert (
        list(map(str, decision_list.rules)) == ["capital_share > 0.5"]
        and decision_list.rules[0].covered < 40
    )


def test_learned_rules_generalise_to_held_out_labels(spark, medium_dir):
    docs_df = load(spark, medium_dir, "documents")
    labels_df = load(spark, medium_dir, "labels")
    is_held_out = col("doc_id") % 4 == 0
    verdicts_df = judge_quality(
        docs_df, learn_quality_rules(docs_df, labels_df.filter(~is_held_out))
    ).filter("NOT base_failed")
    outcomes = Counter(
        (row.quality, row.kept)
        for row in verdicts_df.join(labels_df.filter(is_held_out), "doc_id").collect()
    )
    assert (
        outcomes[1, False] <= 0.03 * outcomes[1, True]
        and outcomes[0, False] >= 2 * outcomes[0, True] + 1
    )


def test_quality_verdicts_reports_base_statistics(spark, small_dir):
    rows = queries.quality_verdicts(spark, small_dir).collect()
    expected = {
        row["doc_id"]: base_statistics(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    assert {row.doc_id: row[1:7] for row in rows} == expected
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in rows)
