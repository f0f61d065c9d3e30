"""Tests for tokenizers, word count output files and sketches."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from kithmark.functions.text import fold, quoted, strip, words
from kithmark.jobs.word_counts import count_words, count_words_by_dataset
from kithmark.operators.text import sketches
from kithmark.queries import words as queries
from tests.support.comparing import assert_same_rows
from tests.support.tables import create_df, read_part_files, read_rows, write_text

TEXT = "the cat  the\nThe cat,\tdog\n\na\xa0b the\n"


@pytest.fixture
def source(tmp_path):
    return write_text(tmp_path / "in" / "text.txt", TEXT)


def evaluate_expression(spark, column_fn, values: list) -> list:
    df = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    return [row[1] for row in sorted(df.select("n", column_fn(col("value"))).collect())]


def test_whitespace_handling_matches_python(spark):
    characters = [chr(code_point) for code_point in [*range(0x3100), 0xFEFF, 0x1F33F]]
    text = "x".join(characters)
    assert evaluate_expression(spark, words, [text]) == [text.split()]
    padded = [f"{character}x{character}" for character in characters]
    assert evaluate_expression(spark, strip, padded) == [
        value.strip() for value in padded
    ]


def test_quoting_matches_python_repr(spark):
    values = [
        "plain",
        "it's",
        '"so"',
        'it\'s"both"',
        "back\\slash",
        "\\'",
        "caf\xe9",
        "",
    ]
    assert evaluate_expression(spark, quoted, values) == list(map(repr, values))


def test_normalization_preserves_inner_punctuation_and_symbols(spark):
    values = ["“Don't!”", "$5+", "...", "ΟΔΟΣ,", "İ"]
    assert evaluate_expression(spark, fold, values) == [
        "don't",
        "$5+",
        "",
        "ΟΔΟΣ".lower(),
        "İ".lower(),
    ]


def test_tuple_format_does_not_overwrite_existing_output(spark, tmp_path, source):
    count_words(spark, source, str(tmp_path / "out"))
    assert sorted(read_part_files(tmp_path / "out").splitlines()) == sorted(
        map(repr, Counter(TEXT.split()).items())
    )
    with pytest.raises(FileExistsError):
        count_words(spark, source, str(tmp_path / "out"))


def test_sorted_formats_overwrite_existing_output(
    spark, as_on_a_cluster, tmp_path, source
):
    count_words(spark, source, str(tmp_path / "out"), "tabs")
    assert (
        read_part_files(tmp_path / "out")
        == "The\t1\na\xa0b\t1\ncat\t1\ncat,\t1\ndog\t1\nthe\t3\n"
    )
    count_words(spark, source, str(tmp_path / "out"), "spaces")
    assert (
        read_part_files(tmp_path / "out")
        == " 2\nThe 1\na\xa0b 1\ncat 1\ncat,\tdog 1\nthe 3\n"
    )


def test_uses_filename_as_dataset_and_preserves_carriage_returns(spark, tmp_path):
    for name, text in {
        "a b+c%20.txt": "x x\r\ny\rz\n",
        "B.txt": "x",
        "empty.txt": "",
    }.items():
        write_text(tmp_path / "in" / name, text)
    counts_df = count_words_by_dataset(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), "space"
    )
    assert_same_rows(
        counts_df,
        [
            ("B.txt", "x", 1),
            *(("a b+c%20.txt", word, 1) for word in ("x", "x\r", "y\rz")),
        ],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_sketch_estimates_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_by_dataset = defaultdict(Counter)
    for _, dataset, text in read_rows(data_dir, "corpus_lines"):
        counts_by_dataset[dataset].update((text or "").split())
    corpus_counts = sum(counts_by_dataset.values(), Counter())

    vocabulary_sizes = queries.approx_vocabulary_size(spark, data_dir).collect()
    assert {row.dataset: row.total_words for row in vocabulary_sizes} == {
        name: c.total() for name, c in counts_by_dataset.items()
    }
    for row in vocabulary_sizes:
        assert row.distinct_words == pytest.approx(
            len(counts_by_dataset[row.dataset]), rel=0.03
        )
        assert row.corpus_distinct_words == pytest.approx(len(corpus_counts), rel=0.03)
    assert_finds_frequent_words(
        queries.approx_frequent_words(spark, data_dir).collect(), corpus_counts, 0.001
    )


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    rng = random.Random(2)
    tokens = [f"w{int(rng.paretovariate(0.2))}" for _ in range(60_000)]
    corpus_df = create_df(
        spark, "corpus_lines", [(n, "d", " ".join(tokens[n::50])) for n in range(50)]
    ).repartition(7)
    assert_finds_frequent_words(
        sketches.estimate_frequent_words(corpus_df, share=0.02).collect(),
        Counter(tokens),
        0.02,
    )


def assert_finds_frequent_words(
    rows: list, counts: Counter, min_support: float
) -> None:
    threshold = counts.total() * min_support
    assert {word for word, count in counts.items() if count >= threshold} <= {
        row.word for row in rows
    }
    for word, estimate, total in rows:
        assert total == counts.total() and counts[word] >= threshold / 2
        assert counts[word] <= estimate <= counts[word] + threshold / 10
