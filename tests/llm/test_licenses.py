"""Test seeded fuzzy search against brute-force edit distance over all word spans. The typos are intentional."""

import random
import re

import pytest

from kithmark.llm import queries
from kithmark.llm.licenses import Notice, find_notices
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)

PHRASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for a in source:
        previous_row, row = row, [row[0] + 1]
        for i, b in enumerate(target):
            row.append(
                min(previous_row[i] + (a != b), previous_row[i + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def compute_expected_report(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASE_LABELS.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_matches_within_max_edit_distance(spark):
    rng = random.Random(1)
    phrase = "all rights reserved"
    texts = []
    for _ in range(400):
        chars = list(phrase)
        for _ in range(rng.randint(0, 4)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choices(
                "ler é", k=rng.randint(0, 1)
            )
        texts.append(
            f"{rng.choice(['', 'a', 'some'])} {''.join(chars)} {rng.choice(['', 'd', 'more'])}"
        )
    for row in find_notices(
        make_documents(spark, texts), [Notice("reserved", phrase, 3)]
    ).collect():
        words = row.text.split()
        min_distance = min(
            edit_distance(" ".join(words[a:b]), phrase)
            for b in range(len(words) + 1)
            for a in range(b)
        )
        assert [notice.edits for notice in row.notices] == [min_distance] * (
            min_distance <= 3
        ), row.text


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 É, the GNU  General\nPublic Licence; (CC-BY) acc by A11 rights_reserved."
    (row,) = find_notices(make_documents(spark, [text])).collect()
    assert [(n.word, n.label, n.edits, text[n.start : n.end]) for n in row.notices] == [
        (4, "gpl", 1, "General\nPublic Licence"),
        (7, "cc-by", 0, "CC-BY"),
        (11, "reserved", 2, "A11 rights_reserved"),
    ]
    assert row.notices[0].score == pytest.approx(21 / 22)


def test_handles_edge_case_rows_overlapping_matches_and_many_notices(spark):
    texts = [*EDGE_CASE_TEXTS, "la la la la", f"{generate_text(1, 9)} LA-LA\n" * 10_000]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "n_words", "notices"
    )
    actual = sorted(find_notices(docs_df, [Notice("song", "La la")] * 2).collect())
    assert [row.n_words for row in actual] == [
        compute_expected_report(text)[0] for text in texts
    ]
    assert [len(row.notices) for row in actual] == [0] * len(EDGE_CASE_TEXTS) + [
        3,
        10_000,
    ]


@pytest.mark.parametrize("notices", [[], [Notice("x", "--")], [Notice("x", "ab", 2)]])
def test_rejects_notices_that_would_match_anything(spark, notices):
    with pytest.raises(ValueError):
        find_notices(make_documents(spark, []), notices)


def test_query_counts_exact_matches_and_adds_fuzzy_match_labels(
    spark, medium_dir, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by cc by",
        "All right reserved. MIT license",
        "ALL RIGHTS\xa0RESERVED cc\x7fby",
    ]
    edge_case_dir = write_corpus(
        str(tmp_path),
        documents=[(n, text, None, None, None) for n, text in enumerate(texts)],
    )
    for data_dir in (medium_dir, edge_case_dir):
        rows = sorted(queries.license_notices(spark, data_dir).collect())
        expected = {
            row["doc_id"]: compute_expected_report(row["text"])
            for row in read_table_rows(data_dir, "documents")
        }
        assert {row.doc_id: row[1:6] for row in rows} == expected
    assert [row[6:] for row in rows[-4:]] == [
        ("", 0),
        ("cc-by", 1),
        ("mit,reserved", 1),
        ("cc-by,reserved", 1),
    ]
