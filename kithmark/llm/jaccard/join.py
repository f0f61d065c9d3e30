"""Near-duplicate clustering and deduplication of documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from kithmark.functions.names import column_named, unique_column_name
from kithmark.llm.jaccard.fragments import linkable_sets, links_with_rare_shingles
from kithmark.llm.jaccard.order import fingerprint_sets, shared_runs
from kithmark.llm.jaccard.settings import Layout, Similarity
from kithmark.llm.jaccard.tiles import links_by_common_shingles
from kithmark.plans.components import label_components
from kithmark.plans.partitioning import skew_aware_join
from kithmark.plans.scratch import materialize, save


def near_duplicate_classes(
    df: DataFrame, similarity: Similarity = Similarity(), layout: Layout = Layout()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the connected component's smallest ID) and ``n_links`` per ``doc_id``.

    Text is split on ASCII whitespace, with A-Z lowercased, and converted to a set of distinct shingles. A text
    shorter than the shingle size yields one shingle. A text that is null or has no words yields none and matches
    nothing. ``n_links`` counts the other documents that match directly, including exact duplicates. The similarity
    threshold is inclusive. Shingles are compared by 64-bit hashes; nothing else is approximate.

    Texts are never truncated. Rows with a null ID are ignored. Rows sharing an ID are deduplicated, keeping the
    lexicographically greatest text. Other columns are ignored, and an empty input produces an empty result.
    """
    texts_df = _deduplicate_by_id(df.select(col("doc_id").cast("bigint"), "text"))
    return _cluster_near_duplicates(
        texts_df.filter("doc_id IS NOT NULL"), similarity, layout
    )


def drop_near_duplicates(
    df: DataFrame, similarity: Similarity = Similarity(), layout: Layout = Layout()
) -> DataFrame:
    """Keep one unmodified row with the smallest ``doc_id`` per cluster. All rows with a null ID are retained."""
    deduped_df = _deduplicate_by_id(df)
    texts_df = deduped_df.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    dup_ids = save(
        _cluster_near_duplicates(texts_df, similarity, layout)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return skew_aware_join(deduped_df, dup_ids, ["doc_id"], "left_anti").select(
        *map(column_named, df.columns)
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the row with the greatest text per non-null ``doc_id``. Only IDs are scanned unless duplicates exist."""
    counts_df = df.groupBy("doc_id").count()
    dup_ids = save(
        counts_df.filter("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    )
    if not dup_ids.count:
        return df
    row_col = unique_column_name("row", df)
    max_row = max_by(struct(*map(column_named, df.columns)), struct("text")).alias(
        row_col
    )
    deduped_df = (
        skew_aware_join(df, dup_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
        .select(f"{row_col}.*")
    )
    return deduped_df.unionByName(skew_aware_join(df, dup_ids, ["doc_id"], "left_anti"))


def _cluster_near_duplicates(
    df: DataFrame, similarity: Similarity, layout: Layout
) -> DataFrame:
    fingerprints = save(fingerprint_sets(df, similarity.words), shingles=F.sum("size"))
    members_df = _with_representatives(fingerprints.rows)
    dup_ids = save(members_df.filter("doc_id != node").select("doc_id"))
    representatives_df = df.join(dup_ids.for_join(), "doc_id", "left_anti")
    runs_df = shared_runs(
        representatives_df,
        similarity.words,
        fingerprints.measures["shingles"] or 0,
        layout,
    )
    candidate_sets = linkable_sets(
        runs_df, members_df.filter("doc_id = node").drop("node"), similarity, layout
    )
    common_links_df = links_by_common_shingles(candidate_sets.rows, similarity, layout)
    links_df = materialize(
        links_with_rare_shingles(candidate_sets, similarity, layout).union(
            common_links_df
        )
    )

    edges_df = links_df.filter("partner < doc_id").select("doc_id", "partner")
    link_counts_df = links_df.groupBy(col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = save(
        link_counts_df.join(label_components(edges_df).drop("component_size"), "node")
    )
    return skew_aware_join(members_df, components, ["node"], "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, node) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )


def _with_representatives(fingerprints_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``size``, ``node`` (smallest ID with the same set) and ``copies`` (documents with it)."""
    grouped = fingerprints_df.filter("size > 0").groupBy("fingerprint")
    duplicates = save(
        grouped.agg(F.min("doc_id").alias("node"), count("*").alias("copies")).filter(
            "copies > 1"
        )
    )
    return materialize(
        skew_aware_join(
            fingerprints_df, duplicates, ["fingerprint"], "left"
        ).selectExpr(
            "doc_id",
            "size",
            "coalesce(node, doc_id) AS node",
            "coalesce(copies, 1) AS copies",
        )
    )
