"""Test PII seed matches against reference regexes, and pattern bootstrapping. All personal data is synthetic."""

import hashlib
import random
import re

from kithmark.llm import queries
from kithmark.llm.pii import BootstrapConfig, find_personal_data, learn_patterns
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents,
    generate_text,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seeded_pii(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_reference_regexes(spark):
    fragments = [*"@.-_+ ()0é😀\n", "a@b.c", "x_y", "1.2.3", "255", "256", "00017"]
    fragments += ["4111 1111 1111 1111", "+44 20 7946 0958"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "999.1.1.1.1.1.1.1",
        "1.2.3.4@a.b",
        "41111111111111110000",
    ]
    result = find_personal_data(make_documents(spark, texts))
    assert_no_python_udfs(result)
    actual = {
        row.doc_id: [tuple(s) for s in row.spans if s.kind != "identifier"]
        for row in result.collect()
    }
    assert actual == {
        doc_id: find_seeded_pii(text) for doc_id, text in enumerate(texts)
    }
    assert {span[0] for spans in actual.values() for span in spans} == set(FORMATS)


def test_handles_long_repetitive_texts_and_many_matches(spark):
    long_texts = [
        "7" * 300_000,
        "1 " * 150_000 + "1a",
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "+1" + " " * 300_000,
    ]
    docs_df = make_documents(spark, [*long_texts, "é x@y.zz " * 10_000])
    actual = [row.spans for row in sorted(find_personal_data(docs_df).collect())]
    assert [len(spans) for spans in actual] == [0, 0, 0, 1, 0, 10_000]
    assert actual[-1][-1] == ("email", 89_993, 89_999)


def test_bootstrapping_iteratively_learns_patterns_from_seeds(spark):
    texts = [f"Please call +1 202 555 {n:04} soon." for n in range(900)]
    texts += [f"Please call 555-{n:04} soon." for n in range(40)]
    texts += [f"My pager: 555-{n:04}" for n in range(40)]
    texts += [f"It cost {n}0000 euros, said a{n}@example.org" for n in range(1, 50)]
    texts += ["My pager: PG-77001", "It cost 5550001 euros.", "Please call me soon."]
    docs_df = make_documents(spark, texts)

    def find_identifiers(config: BootstrapConfig) -> set[str]:
        rows = find_personal_data(docs_df, bootstrap=config).collect()
        return {
            texts[row.doc_id][s.start : s.end]
            for row in rows
            for s in row.spans
            if s.kind == "identifier"
        }

    local_numbers = {f"555-{n:04}" for n in range(40)}
    assert find_identifiers(BootstrapConfig(steps=1)) == local_numbers
    assert find_identifiers(BootstrapConfig()) == local_numbers | {"PG-77001"}
    patterns = {row.pattern for row in learn_patterns(docs_df).collect()}
    assert {
        "please call _",
        "call _ soon",
        "pager _",
    } <= patterns and "cost _" not in patterns


def test_duplicate_rows_are_preserved_but_add_no_pattern_support(spark):
    doc_rows = [
        *[(1, "write to a@b.cd")] * 50,
        (None, "write to 1234567"),
        (None, generate_text(1, 20)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", doc_rows),
        "row",
        "found",
        "spans",
        "pattern",
    )
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans])
        for row in find_personal_data(docs_df).collect()
    ]
    assert_same_rows(actual, [*[(1, [("email", 9, 15)])] * 50, (None, []), (None, [])])


def test_query_returns_counts_and_digests_of_seed_spans(spark, medium_dir):
    actual = {
        row.doc_id: row for row in queries.personal_data(spark, medium_dir).collect()
    }
    for document in read_table_rows(medium_dir, "documents"):
        row, seed_spans = actual.pop(document["doc_id"]), find_seeded_pii(
            document["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in seed_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in seed_spans) for kind in FORMATS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in FORMATS
        ] == serialized_spans
    assert not actual
