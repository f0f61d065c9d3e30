"""Test retrieval against exhaustive scoring, and detection of benchmark leaks injected into synthetic text."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from kithmark.llm import queries
from kithmark.llm.decontamination import (
    Search,
    drop_contaminated,
    find_contamination,
    split_questions,
)
from kithmark.llm.decontamination.wand import BlockMaxIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = generate_text(1, 30)
ANSWER = generate_text(2, 16)


@pytest.mark.parametrize("block_size", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [1, 150, 400, 10_000])
def test_wand_retrieval_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    impacts = rng.geometric(0.03, (60, 200)) * (
        rng.random((60, 200)) < rng.random((60, 1)) ** 3
    )
    query_term_mask = rng.random((80, 60)) < 0.2
    term_hashes = rng.integers(0, 2**64, 60, np.uint64)
    terms, units = np.nonzero(impacts)
    index = BlockMaxIndex(term_hashes[terms], units, impacts[terms, units], block_size)
    query_ids, query_terms = np.nonzero(query_term_mask)
    positions, posting_lists = index.find_terms(term_hashes[query_terms])
    scores = query_term_mask @ impacts
    expected = [
        [*pair, scores[tuple(pair)]]
        for pair in np.argwhere(scores >= threshold).tolist()
    ]
    assert (
        sorted(index.retrieve(query_ids[positions], posting_lists, threshold).tolist())
        == expected
    )


def test_score_is_matched_fraction_of_item_bm25_weight(spark):
    texts = ["a b c d e f a b", "a b x y z w", "p q r s t u v"]
    term_counts = [Counter(zip(text.split(), text.split()[1:])) for text in texts]

    def bm25_weight(term: tuple) -> float:
        doc_freq = sum(term in counts for counts in term_counts)
        term_freq = term_counts[0][term]
        return (
            math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * 7 / 6))
        )

    items_df = table(
        spark, ITEMS_SCHEMA, [(n, text, None) for n, text in enumerate(texts)]
    )
    (leak,) = find_contamination(
        make_documents(spark, ["a b c d e"]), items_df, Search(min_words=5)
    ).collect()
    assert leak.score == pytest.approx(
        sum(map(bm25_weight, list(term_counts[0])[:4]))
        / sum(map(bm25_weight, term_counts[0])),
        abs=1e-6,
    )


def test_distinguishes_full_partial_and_edited_copies(spark):
    edited_words = QUESTION.split()
    edited_words[10] = edited_words[20] = "changed"
    copies = [
        f"{QUESTION} {ANSWER}",
        QUESTION.upper().replace(" ", ",\n"),
        ANSWER,
        " ".join(edited_words),
        " ".join(sorted(QUESTION.split())),
        " ".join(QUESTION.split()[:11]),
    ]
    texts = [
        f"é😀 {generate_text(10 + n, 300)} {copy} {generate_text(20 + n, 50)}"
        for n, copy in enumerate(copies)
    ]
    leaks = find_contamination(
        make_documents(spark, texts),
        table(spark, ITEMS_SCHEMA, [(7, QUESTION, ANSWER)]),
    ).collect()
    assert_same_rows(
        [
            (
                row.doc_id,
                row.item_id,
                row.leaked,
                row.question_overlap,
                row.answer_overlap,
            )
            for row in leaks
        ],
        [
            (0, 7, "both", 1.0, 1.0),
            (1, 7, "question", 1.0, 0.0),
            (2, 7, "answer", 0.0, 1.0),
            (3, 7, "question", 28 / 30, 0.0),
        ],
    )
    assert all(
        texts[row.doc_id][row.start : row.end] == copies[row.doc_id] for row in leaks
    )


def test_flags_long_spans_and_full_questions_regardless_of_overlap_ratio(spark):
    # Each case is (item length, question length, copy start, copy end), measured in words.
    cases = [
        (59, 40, 21, 49),
        (200, 134, 30, 90),
        (15, 10, 0, 10),
        (16, 11, 0, 11),
        (96, 5, 0, 5),
    ]
    items, copies, expected = [], [], []
    for n, (item_len, question_len, start, end) in enumerate(cases):
        words = [f"w{n}x{i}" for i in range(item_len)]
        items.append(
            (n, " ".join(words[:question_len]), " ".join(words[question_len:]))
        )
        copies.append(" ".join(words[start:end]))
        expected.append(
            (
                n,
                n,
                (min(end, question_len) - start) / question_len,
                max(end - question_len, 0) / (item_len - question_len),
            )
        )
    texts = [
        f"{generate_text(10 + n, 90)} {copy} {generate_text(9, 50)}"
        for n, copy in enumerate([*copies, "Why not?"])
    ]
    docs_df = make_documents(spark, texts)
    items_df = table(spark, ITEMS_SCHEMA, [*items, (9, "Why not?", ANSWER)])
    leaks = find_contamination(docs_df, items_df).collect()
    assert_same_rows(
        [
            (row.doc_id, row.item_id, row.question_overlap, row.answer_overlap)
            for row in leaks
        ],
        expected,
    )
    assert all(
        texts[row.doc_id][row.start : row.end] == copies[row.doc_id] for row in leaks
    )
    assert_same_rows(
        drop_contaminated(docs_df, items_df).select("doc_id"), [(len(cases),)]
    )


def test_flags_13_grams_even_with_low_scores_but_not_12_grams(spark):
    def make_ngram(start: int, length: int) -> str:
        return " ".join(f"w{i}" for i in range(start, start + length))

    copies = [make_ngram(start, 13) for start in range(180)]
    texts = [
        f"{generate_text(n, n)} {copy} {generate_text(n, 20)}"
        for n, copy in enumerate(copies)
    ]
    # Shorter matches with a larger combined overlap must not mask the 13-gram.
    texts.append(
        f"{make_ngram(0, 10)} and {make_ngram(12, 10)} {generate_text(5, 2000)} {make_ngram(60, 13)}"
    )
    copies.append(make_ngram(60, 13))
    texts += [make_ngram(start, 12) for start in range(181)]
    items_df = table(
        spark, ITEMS_SCHEMA, [(1, make_ngram(0, 128), make_ngram(128, 64))]
    )
    leaks = sorted(find_contamination(make_documents(spark, texts), items_df).collect())
    assert [
        (row.doc_id, texts[row.doc_id][row.start : row.end]) for row in leaks
    ] == list(enumerate(copies))
    assert leaks[26].score == pytest.approx(6 / 31, abs=1e-5)


def test_detects_items_regardless_of_offset_or_sharding(spark):
    items = [
        (n, generate_text(100 + n, length), "yes")
        for n, length in enumerate([6, 14, 33, 400])
    ]
    texts = [
        f"{generate_text(0, offset)} {items[offset % 4][1]} yes {generate_text(1, offset % 3)}"
        for offset in range(260)
    ]
    docs_df = make_documents(spark, texts)
    items_df = table(spark, ITEMS_SCHEMA, items)
    unsharded_leaks = find_contamination(docs_df, items_df).collect()
    assert sorted((row.doc_id, row.item_id, row.score) for row in unsharded_leaks) == [
        (n, n % 4, 1.0) for n in range(260)
    ]
    assert_same_rows(
        find_contamination(docs_df, items_df, Search(shard_words=100)), unsharded_leaks
    )


def test_handles_edge_case_documents_and_items(spark):
    contaminated_text = f"{generate_text(3, 100_000)} {QUESTION}"
    doc_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, contaminated_text),
        (50, contaminated_text),
        (None, "clean"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", doc_rows).select("text", "doc_id"),
        "item_id",
        "score",
    )
    items = [
        (1, QUESTION, None),
        (1, QUESTION, None),
        (None, None, QUESTION),
        (3, None, None),
        (4, "twice the", "same"),
    ]
    items_df = with_conflicting_columns(
        table(spark, ITEMS_SCHEMA, items), "doc_id", "item", "units"
    )
    result = find_contamination(docs_df, items_df).select("doc_id", "item_id", "leaked")
    assert_same_rows(result, [(50, 1, "question"), (50, None, "answer")] * 2)
    assert_same_rows(
        drop_contaminated(docs_df, items_df),
        [row for row in docs_df.collect() if row.doc_id != 50],
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == len(doc_rows)
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()


@pytest.mark.parametrize("shard_words", [1_000_000, 60])
def test_drops_contaminated_rows_by_text_regardless_of_id(spark, shard_words):
    items = [(n, generate_text(100 + n, 30), None) for n in range(6)]
    clean_rows = [(None, "clean"), (1, "clean, under the id of a leak"), (2, None)]
    contaminated_rows = [
        (None if n % 2 else 1, f"{generate_text(n, 40)} {question}")
        for n, question, _ in items
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", clean_rows + contaminated_rows),
        "digest",
        "_digest",
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, ITEMS_SCHEMA, items), Search(shard_words=shard_words)
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert ("Join" in get_physical_plan(clean_df)) == (shard_words == 60)
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_splits_text_at_last_question_mark_or_before_final_third(spark):
    result = split_questions(
        make_documents(spark, ["Who? Why? Because", "a b\nc d e f", "", None])
    ).drop("text")
    assert_same_rows(
        result,
        [(0, "Who? Why?", " Because"), (1, "a b c d", "e f"), (2, "", ""), (3, "", "")],
    )


def test_query_finds_benchmark_items_contained_in_documents(spark, medium_dir):
    def read_normalized_texts(table_name: str, id_column: str) -> dict[int, str]:
        return {
            row[id_column]: re.sub(r"\W+", " ", f" {row['text'].lower()} ")
            for row in read_table_rows(medium_dir, table_name)
        }

    texts = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    assert expected
    assert_same_rows(
        queries.benchmark_leaks(spark, medium_dir).select("doc_id", "item_id"), expected
    )
