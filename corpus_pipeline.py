"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage consumes the output of the previous one. All but the last preserve the input schema, including any extra
columns. Texts are never truncated, and an empty input produces an empty output. Only the near-duplicate stage
deduplicates rows, and only that stage passes rows with a null id through unchecked.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from kithmark.llm import bpe, decontamination, jaccard, secret_scan, toxicity
from kithmark.llm.queries import toxicity_model
from kithmark.llm.tables import load
from kithmark.plans.partitioning import repartition_small_input
from kithmark.plans.scratch import new_scratch_path, scratch_scope
from kithmark.sources import filesystem


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        repartition_small_input(docs), toxicity_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster. Texts without words form their own clusters."""
    return jaccard.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item of the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, decontamination.split_questions(load(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars`` by the change in length. Other rows are unchanged."""
    text_length = coalesce(length("text"), lit(0))
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and their count, ``n_tokens``. Null and empty texts yield no tokens."""
    encoded_df = bpe.encode(docs, bpe.Tokenizer.from_file())
    return encoded_df.drop("text").withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage as Parquet."""
    docs = load(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        if previous_path:
            filesystem.remove(spark, previous_path)
        docs = spark.read.schema(result_df.schema).parquet(path)
        previous_path = path
    return docs
