"""Corpus table loaders and size-limited sampling of labelled documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from kithmark.plans.partitioning import repartition_small_input
from kithmark.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_HASH_BUCKETS = 2**40


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` using its predefined schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``doc_id`` and ``text`` for all documents, repartitioning small inputs to use all cores."""
    return repartition_small_input(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for a hash-based sample of at most ``limit`` ids.

    Null labels are ignored, and an id with multiple labels is positive if any of them is. Only the sampled labels
    are broadcast, which avoids shuffling the texts.
    """
    labelled = labels.select(
        "doc_id", col(label_col).cast("boolean").alias("label")
    ).dropna()
    id_hash = pmod(xxhash64("doc_id"), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    sample = (
        labelled.filter(id_hash < limit / max(labelled.count(), 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return documents.select("doc_id", "text").join(
        broadcast(sample.orderBy(id_hash, "doc_id").limit(limit)), "doc_id"
    )
