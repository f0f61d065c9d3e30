"""Path-based job entry points for the operators. Tables are Parquet, and existing outputs are never overwritten."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, size

from kithmark.functions.names import column_named, unique_column_name
from kithmark.llm import (
    bpe,
    decontamination,
    jaccard,
    licenses,
    pii,
    quality,
    secret_scan,
    toxicity,
    url_filter,
    warc,
)
from kithmark.llm.spans import redact
from kithmark.plans.partitioning import repartition_small_input
from kithmark.sources import filesystem

logger = logging.getLogger(__name__)


def tokenize(spark: SparkSession, documents: str, rank_file: str, output: str) -> None:
    """Replace each document's text with its token IDs."""
    (df,) = _read_inputs(spark, output, documents)
    bpe.encode(df, bpe.Tokenizer.from_file(rank_file)).drop("text").write.parquet(
        output
    )


def score_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Train a model on the labels, then add each document's toxicity score and offending sentences."""
    df, labels_df = _read_inputs(spark, output, documents, labels)
    toxicity.score_toxicity(df, toxicity.train_toxicity(df, labels_df)).write.parquet(
        output
    )


def find_leaks(spark: SparkSession, documents: str, items: str, output: str) -> None:
    """Find documents that contain a benchmark item. Items have either a question and an answer, or a text."""
    df, items_df = _read_inputs(spark, output, documents, items)
    qa_df = (
        items_df
        if "question" in items_df.columns
        else decontamination.split_questions(items_df)
    )
    decontamination.find_contamination(df, qa_df).write.parquet(output)


def redact_personal_data(spark: SparkSession, documents: str, output: str) -> None:
    """Replace PII with a placeholder. Every document must have a unique, non-null ID."""
    (df,) = _read_inputs(spark, output, documents)
    if not df.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        raise ValueError(f"{documents} has missing or repeated ids")
    spans_col = unique_column_name("spans", df)
    pii_df = (
        pii.find_personal_data(df).filter(size("spans") > 0).toDF("doc_id", spans_col)
    )
    redacted_df = df.join(pii_df, "doc_id", "left").withColumn(
        "text", redact(col("text"), col(spans_col), "[PERSONAL]")
    )
    redacted_df.select(*map(column_named, df.columns)).write.parquet(output)


def redact_secrets(spark: SparkSession, documents: str, output: str) -> None:
    """Replace passwords, keys and random tokens with a placeholder."""
    secret_scan.redact_secrets(*_read_inputs(spark, output, documents)).write.parquet(
        output
    )


def judge_urls(spark: SparkSession, pages: str, rules: str, output: str) -> None:
    """Classify each page's URL as allowed or blocked using a rules table."""
    pages_df, rules_df = _read_inputs(spark, output, pages, rules)
    url_filter.classify_urls(pages_df.select("page_id", "url"), rules_df).write.parquet(
        output
    )


def judge_quality(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Learn and log quality rules, then add each document's statistics and classification."""
    df, labels_df = _read_inputs(spark, output, documents, labels)
    model = quality.learn_quality_rules(df, labels_df)
    for rule in model.rules:
        logger.info(
            "reject if %s (%d examples, %.1f%% of them bad)",
            rule,
            rule.covered,
            100 * rule.precision,
        )
    quality.judge_quality(df, model).write.parquet(output)


def archive_pages(spark: SparkSession, pages: str, folder: str) -> None:
    """Write pages as WARC files to a new folder, along with an ``archives.parquet`` manifest."""
    warc.write_archives(*_read_inputs(spark, folder, pages), folder).write.parquet(
        f"{folder}/archives.parquet"
    )


def normalise_archives(spark: SparkSession, archives: str, folder: str) -> None:
    """Rewrite gzipped WARC files with one member per record, an index and an ``archives.parquet`` manifest."""
    _check_paths(spark, folder, archives)
    warc.normalise_archives(warc.list_archives(spark, archives), folder).write.parquet(
        f"{folder}/archives.parquet"
    )


def find_licenses(spark: SparkSession, documents: str, output: str) -> None:
    """List every license notice with its document ID and position."""
    notices_df = licenses.find_notices(*_read_inputs(spark, output, documents))
    notices_df.select("doc_id", inline("notices")).write.parquet(output)


def deduplicate(spark: SparkSession, documents: str, output: str) -> None:
    """Keep one document per near-duplicate cluster."""
    jaccard.drop_near_duplicates(*_read_inputs(spark, output, documents)).write.parquet(
        output
    )


def _read_inputs(spark: SparkSession, output: str, *tables: str) -> list[DataFrame]:
    _check_paths(spark, output, *tables)
    return [repartition_small_input(spark.read.parquet(path)) for path in tables]


def _check_paths(spark: SparkSession, output: str, *inputs: str) -> None:
    filesystem.check_job_paths(spark, inputs, output)
    if filesystem.exists(spark, output):
        raise FileExistsError(f"the output {output} exists already")
