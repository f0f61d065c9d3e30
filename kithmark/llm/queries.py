"""Queries that run each operator on a full table in a data directory and summarize its output for comparison."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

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
from kithmark.llm.spans import Detector, format_spans
from kithmark.llm.tables import load, load_texts
from kithmark.plans.partitioning import repartition_small_input
from kithmark.plans.scratch import new_scratch_path

# The crawl policy's literal site rules, which take precedence over pattern rules.
SITE_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)

# Notice phrases whose exact matches are counted in the license report.
COUNTED_PHRASES = ("cc by", "general public license", "all rights reserved")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    tokenizer = bpe.Tokenizer.from_file()
    return bpe.decode(
        bpe.encode(load_texts(spark, data_dir), tokenizer, packed=True), tokenizer
    ).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, offending sentences, and whether its label was held out from training."""
    scored_df = toxicity.score_toxicity(
        load_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    sentence_spans = transform(
        "offending", lambda sentence: concat_ws(":", sentence["start"], sentence["end"])
    )
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join(sentence_spans, ",").alias("offending"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    return toxicity.train_toxicity(
        load_texts(spark, data_dir),
        load(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document leaks the item."""
    benchmark_df = decontamination.split_questions(load(spark, data_dir, "benchmark"))
    return decontamination.find_contamination(load_texts(spark, data_dir), benchmark_df)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per seed detector and all of its PII spans."""
    return _summarize_spans(
        pii.find_personal_data(load_texts(spark, data_dir)), pii.SEED_DETECTORS
    )


def exposed_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known format and the spans of those secrets and any random tokens."""
    return _summarize_spans(
        secret_scan.find_secrets(load_texts(spark, data_dir)), secret_scan.FORMATS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict for each page's URL and the site ``rule`` or ``pattern`` that determined it."""
    rules = pa.table(
        list(zip(*SITE_RULES, *url_filter.DEFAULT_RULES, strict=True)),
        ["rule", "verdict"],
    )
    classified_df = url_filter.classify_urls(
        load(spark, data_dir, "pages").drop("html"), spark.createDataFrame(rules)
    )
    return classified_df.select(
        "page_id",
        "host",
        "path",
        when(col("is_literal"), col("rule")).alias("rule"),
        "verdict",
        when(~col("is_literal"), col("rule")).alias("pattern"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, whether it is kept, and the first matching learned rule, if any."""
    documents = load_texts(spark, data_dir)
    evaluated_df = quality.judge_quality(
        documents,
        quality.learn_quality_rules(documents, load(spark, data_dir, "labels")),
    )
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and summarize each page's record as read back via the index."""
    archive_dir = new_scratch_path(spark, "archives")
    archives = warc.write_archives(
        repartition_small_input(load(spark, data_dir, "pages")),
        f"{archive_dir}/written",
    )
    records_df = warc.read_records(
        warc.read_index(warc.normalise_archives(archives, f"{archive_dir}/normalised"))
    )
    pages_df = warc.resolve_revisits(
        records_df,
        payload_bytes=length("payload").cast("bigint"),
        payload_digest=sha1("payload"),
    )
    return pages_df.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original AS refers_to",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's exact ``COUNTED_PHRASES`` match positions, notice labels and highest notice score."""

    def format_labels(notices_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{notices_col}.label")), ",")

    exact_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*COUNTED_PHRASES),
    )
    notices_df = licenses.find_notices(load_texts(spark, data_dir)).withColumn(
        "counted", exact_matches
    )
    return notices_df.select(
        "doc_id",
        "n_words",
        size("counted").cast("bigint").alias("n_base"),
        array_min("counted.word").alias("first_word"),
        array_max("counted.word").alias("last_word"),
        format_labels("counted").alias("base_labels"),
        format_labels("notices").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count, near-duplicate cluster and link count."""
    return jaccard.near_duplicate_classes(load_texts(spark, data_dir))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _summarize_spans(spans_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return a span count per detector, a digest of the detectors' spans, and all spans formatted as a string."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    kinds = [detector.kind for detector in detectors]
    return spans_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
