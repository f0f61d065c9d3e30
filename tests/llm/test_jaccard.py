"""Test near-duplicate clusters and link counts against brute-force pairwise comparison on every execution path."""

import random
import re

import pytest

from kithmark.llm import queries, queries_sql
from kithmark.llm.jaccard import (
    Layout,
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from kithmark.plans import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows

LAYOUTS = {
    "usual": (Similarity(), Layout()),
    "all rare": (Similarity(), Layout(rare_holders=10_000, task_shingles=2_000)),
    "small tiles": (
        Similarity(),
        Layout(rare_holders=3, block_sets=8, block_runs=200, fragment_runs=5),
    ),
    "hot shingles": (
        Similarity(),
        Layout(rare_holders=4, probe_every=2, hot_probes=3, max_hot=150),
    ),
    "word sets": (
        Similarity(words=1, percent=50),
        Layout(rare_holders=5, block_sets=30),
    ),
}


def cluster_by_brute_force(
    texts: list[str | None], similarity: Similarity = Similarity()
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        length = similarity.words
        return {
            tuple(words[n : n + length])
            for n in range(max(len(words) - length + 1, bool(words)))
        }

    shingle_sets = list(map(extract_shingles, texts))
    neighbors = [
        [
            n
            for n, b in enumerate(shingle_sets)
            if n != m and a and 100 * len(a & b) >= similarity.percent * len(a | b)
        ]
        for m, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [
        (n, len(shingle_sets[n]), component_ids[n], len(neighbors[n]))
        for n in range(len(shingle_sets))
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate exact duplicates, near-duplicate clusters, a sliding-window chain and texts with shared passages."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWICE  the\nsame",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a " * 5,
        "a " * 50,
    ]
    for seed, cluster_size in enumerate([2, 3, 8, 40, 70]):
        texts += [
            apply_random_edits(rng, generate_text(seed, 70), rng.randint(0, 2))
            for _ in range(cluster_size)
        ]
    chain_words = generate_text(10, 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 4)]
    passages = [
        generate_text(20 + n, length) for n, length in enumerate([60, 30, 8, 6, 5, 3])
    ]
    texts += [" ".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(120)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("name", LAYOUTS)
def test_matches_brute_force_for_every_layout(spark, name):
    texts, (similarity, layout) = make_near_duplicate_corpus(), LAYOUTS[name]
    result = near_duplicate_classes(make_documents(spark, texts), similarity, layout)
    assert_same_rows(result, cluster_by_brute_force(texts, similarity))


def test_matches_brute_force_with_broadcast_disabled(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    texts = make_near_duplicate_corpus()[:120]
    assert_same_rows(
        near_duplicate_classes(make_documents(spark, texts)),
        cluster_by_brute_force(texts),
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    numbers = [str(n) for n in range(104)]
    long_text = generate_text(1, 150_000)
    texts = [
        " ".join(numbers),
        " ".join(numbers[:84]),
        " ".join(numbers[21:]),
        long_text,
        f"{long_text} end",
        long_text[:600_000],
    ]
    actual = sorted(near_duplicate_classes(make_documents(spark, texts)).collect())
    assert [row.n_shingles for row in actual[:3]] == [100, 80, 79]
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 3, 5]


def test_thousands_of_near_duplicates_form_one_fully_connected_cluster(spark):
    docs_df = spark.range(4_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(1, 60)} ', id % 3000) AS text"
    )
    assert_same_rows(
        near_duplicate_classes(docs_df).groupBy("component_id", "n_links").count(),
        [(0, 3_999, 4_000)],
    )


def test_handles_null_and_duplicate_ids(spark):
    doc_rows = [
        *[(-5, "a b"), (7, None)] * 2,
        (2**62, "A B"),
        (3, None),
        (3, "x"),
        (4, "x"),
        (None, "a b"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", doc_rows),
        "size",
        "component_id",
        "count",
        "_row",
    )
    expected = [
        (-5, 1, -5, 1),
        (2**62, 1, -5, 1),
        (3, 1, 3, 1),
        (4, 1, 3, 1),
        (7, 0, 7, 0),
    ]
    assert_same_rows(near_duplicate_classes(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(-5, "a b"), (3, "x"), (7, None), (None, "a b")],
    )


def test_null_and_blank_texts_form_singleton_clusters(spark):
    assert_same_rows(
        near_duplicate_classes(make_documents(spark, [None, "", " "])),
        [(n, 0, n, 0) for n in range(3)],
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_dir),
        queries_sql.NEAR_DUPLICATE_CLASSES,
        medium_dir,
    )
