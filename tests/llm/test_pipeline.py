"""Tests for the corpus pipeline, the CLI, and all queries on empty tables. Insults, keys and addresses are fake."""

import inspect

import pytest

import corpus_pipeline
from kithmark import cli
from kithmark.llm import bpe, queries
from kithmark.llm.__main__ import main
from kithmark.llm.tables import load
from kithmark.plans.scratch import materialize
from kithmark.sources.tables import table_path
from tests.llm.support import (
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)

BENCHMARK_ITEM = generate_text(900, 30)
TEXTS = {
    n: f"{generate_text(n, 63)} {'You xuqz! ' * (n % 4 == 0)}{generate_text(500 + n, 18)}"
    for n in range(80)
}
TEXTS |= {
    100: None,
    101: "",
    102: TEXTS[1].upper(),
    103: TEXTS[2] + " more",
    104: f"{generate_text(104, 30_000)} {BENCHMARK_ITEM}",
    105: f"{generate_text(105, 9)} password: hunter22, mail a@b.example. All rights reserved",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        str(tmp_path_factory.mktemp("corpus")),
        documents=[
            (n, text, None, "source", None if text is None else len(text))
            for n, text in TEXTS.items()
        ],
        labels=[(n, 1, int(n % 4 == 0)) for n in range(80)],
        benchmark=[(1, BENCHMARK_ITEM), (2, None)],
        pages=[(1, "http://a.example/x", "<p>"), (2, "http://b.example/", None)],
    )


def test_each_stage_handles_edge_case_rows(spark, corpus):
    source_df = load(spark, corpus, "documents")
    docs_df = with_conflicting_columns(
        source_df.union(source_df.filter("doc_id = 3")),
        "score",
        "size",
        "item_id",
        "spans",
        "token_ids",
    )
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            sorted(
                row.doc_id
                for row in docs_df.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        docs_df = output_df
    assert removed_ids == [list(range(0, 80, 4)), [3, 102, 103], [104], []]
    changed_rows = [row for row in docs_df.collect() if row.text != TEXTS[row.doc_id]]
    redacted_text = TEXTS[105].replace("password: hunter22", "[SECRET]")
    assert [(row.text, row.n_chars) for row in changed_rows] == [
        (redacted_text, len(redacted_text))
    ]
    assert (
        corpus_pipeline.tokenize(spark, docs_df, corpus).filter("n_tokens = 0").count()
        == 2
    )


def test_pipeline_tokens_decode_to_retained_texts(spark, corpus):
    rows = bpe.decode(
        corpus_pipeline.run(spark, corpus), bpe.Tokenizer.from_file()
    ).collect()
    retained_ids = [*(n for n in range(80) if n % 4), 100, 101, 105]
    expected = {
        n: (TEXTS[n] or "").replace("password: hunter22", "[SECRET]")
        for n in retained_ids
    }
    assert {row.doc_id: row.decoded.decode() for row in rows} == expected


QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and not name.startswith("_")
    and function is not queries.toxicity_model
]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(str(tmp_path))).collect() == []


def test_cli_commands_write_output_tables(spark, monkeypatch, corpus, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    documents_path, labels_path, benchmark_path, pages_path = (
        table_path(corpus, name)
        for name in ("documents", "labels", "benchmark", "pages")
    )
    rules_path = str(tmp_path / "rules")
    table(spark, "rule string, verdict string", [("a.example", "block")]).write.parquet(
        rules_path
    )
    commands = {
        "score-toxicity": ([documents_path, labels_path], "score >= 0.7", 20),
        "find-leaks": ([documents_path, benchmark_path], "true", 1),
        "redact-personal-data": (
            [documents_path],
            "text LIKE '%mail [PERSONAL]. All%'",
            1,
        ),
        "redact-secrets": ([documents_path], "text LIKE '%[SECRET]%'", 1),
        "judge-urls": ([pages_path, rules_path], "verdict = 'block'", 1),
        "judge-quality": ([documents_path, labels_path], "NOT kept", 3),
        "find-licenses": ([documents_path], "label = 'reserved'", 1),
    }
    for command, (input_paths, condition, expected_count) in commands.items():
        assert main([command, *input_paths, str(tmp_path / command)]) == 0
        assert (
            spark.read.parquet(str(tmp_path / command)).filter(condition).count()
            == expected_count
        ), command

    archive_dir = str(tmp_path / "written")
    normalised_dir = str(tmp_path / "normalised")
    assert [main(["archive-pages", pages_path, archive_dir]) for _ in range(2)] == [
        0,
        1,
    ]
    assert main(["normalise-archives", archive_dir, normalised_dir]) == 0
    assert [
        row.records
        for row in spark.read.parquet(f"{normalised_dir}/archives.parquet").collect()
    ] == [2]
