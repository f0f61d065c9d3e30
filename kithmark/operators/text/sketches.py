"""Approximate word statistics using fixed-size sketches to avoid shuffling the vocabulary."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from kithmark.functions.text import words
from kithmark.operators.text.counts import tokenize
from kithmark.plans.scratch import materialize

_MERGE_GROUPS = 256


def estimate_vocabulary_sizes(corpus: DataFrame, precision: int = 14) -> DataFrame:
    """Return each dataset's exact word count, with approximate distinct counts for the dataset and corpus.

    Uses HyperLogLog sketches with ``2 ** precision`` registers. The default has an error of about 0.8%.
    """
    sketches = materialize(
        corpus.select("dataset", explode_outer(words("text")).alias("word"))
        .groupBy("dataset")
        .agg(
            count("word").alias("total_words"),
            hll_sketch_agg("word", precision).alias("sketch"),
        )
    )
    corpus_estimate = sketches.agg(hll_sketch_estimate(hll_union_agg("sketch")))
    return sketches.select(
        "dataset",
        "total_words",
        hll_sketch_estimate("sketch").alias("distinct_words"),
        corpus_estimate.scalar().alias("corpus_distinct_words"),
    )


def estimate_frequent_words(corpus: DataFrame, share: float = 0.001) -> DataFrame:
    """Find all words that make up at least ``share`` of ``total_words``, with an ``estimate`` of each count.

    Estimates never undercount, and they overcount by at most ``share * total_words / 10``, so the
    result may include false positives just below the threshold.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("the share must lie between 0.0001 and 1")
    max_items_tracked = math.ceil(30 / share)
    k = math.ceil(2 / share)
    # Merge in two stages so that no single task receives every partition's sketch.
    partial_sketches = (
        tokenize(corpus)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
            count("*").alias("words"),
        )
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
        ).alias("top"),
        F.sum("words").alias("total_words"),
    )
    return merged.select(inline("top").alias("word", "estimate"), "total_words").filter(
        col("estimate") >= col("total_words") * (share * 0.999)
    )
