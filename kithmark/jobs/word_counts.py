"""Word count jobs for text files."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from kithmark.functions.text import quoted
from kithmark.operators.text.counts import word_counts
from kithmark.plans.ordering import with_presorted_row_number
from kithmark.plans.scratch import materialize
from kithmark.sources import filesystem
from kithmark.sources.filesystem import Paths
from kithmark.sources.outputs import write_table
from kithmark.sources.text_files import read_corpus, write_lines


@dataclass(frozen=True)
class OutputStyle:
    """Tokenization and output settings for a word count job."""

    tokenizer: str
    line: Callable[[Column, Column], Column]
    sorted: bool
    replaces_output: bool


def _format_as_tuple(word: Column, count: Column) -> Column:
    return concat(lit("("), quoted(word), lit(", "), count, lit(")"))


OUTPUT_STYLES = {
    "tuples": OutputStyle(
        "unicode", _format_as_tuple, sorted=False, replaces_output=False
    ),
    "tabs": OutputStyle(
        "ascii", partial(concat_ws, "\t"), sorted=True, replaces_output=True
    ),
    "spaces": OutputStyle(
        "space", partial(concat_ws, " "), sorted=True, replaces_output=True
    ),
}


def count_words(
    spark: SparkSession,
    source: Paths,
    output: str,
    style: str = "tuples",
    numbered: bool = False,
) -> DataFrame:
    """Count words across all files and write one ``line`` per distinct word.

    ``tuples`` splits on any whitespace, writes ``('word', 3)`` and fails if the output already
    exists. ``tabs`` splits on ASCII whitespace and writes ``word<TAB>3``. ``spaces`` splits on
    single spaces and writes ``word 3``. The last two sort by the word's UTF-8 bytes.

    If ``numbered``, the output is sorted in every style, and the result includes the line number as ``slot``.
    """
    if style not in OUTPUT_STYLES:
        raise ValueError(
            f"unknown style {style!r}; choose from {', '.join(OUTPUT_STYLES)}"
        )
    output_style = OUTPUT_STYLES[style]
    filesystem.check_job_paths(spark, source, output)
    if not output_style.replaces_output and filesystem.exists(spark, output):
        raise FileExistsError(f"the output {output} exists already")
    counts_df = word_counts(read_corpus(spark, source), output_style.tokenizer)
    line = output_style.line(col("word"), col("occurrences").cast("string"))
    if not numbered:
        materialized_df = materialize(counts_df)
        write_lines(
            materialized_df,
            line,
            output,
            order_by="word" if output_style.sorted else None,
        )
        return materialized_df.withColumn("line", line)
    sorted_df = counts_df.orderBy("word").persist()
    try:
        write_lines(sorted_df, line, output)
        return with_presorted_row_number(sorted_df).withColumn("line", line)
    finally:
        sorted_df.unpersist()


def count_words_by_dataset(
    spark: SparkSession, source: Paths, output: str, tokenizer: str = "unicode"
) -> DataFrame:
    """Write each file's word counts to one Parquet table, sorted by ``dataset``.

    Filtering on a dataset reads only its row groups. Unlike partitioning the table by dataset, this
    layout scales to millions of small datasets and spreads a very large one across many files.
    """
    filesystem.check_job_paths(spark, source, output)
    counts_df = word_counts(read_corpus(spark, source), tokenizer, by=["dataset"])
    return write_table(
        counts_df.repartitionByRange("dataset", "word").sortWithinPartitions("dataset"),
        output,
    )
