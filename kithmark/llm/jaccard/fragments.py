"""Compute partial overlaps per fragment of the global shingle order and aggregate them per pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kithmark.llm.expressions import let
from kithmark.llm.jaccard.settings import Layout, Similarity
from kithmark.plans.partitioning import estimate_task_count
from kithmark.plans.scratch import Saved, save


def linkable_sets(
    runs_df: DataFrame, sizes_df: DataFrame, similarity: Similarity, layout: Layout
) -> Saved:
    """Return the sets that share enough shingles with the rest of the corpus to be match candidates.

    ``sizes_df`` has ``doc_id``, ``size`` and the number of ``copies``. The result adds each set's ``rare`` runs, its
    ``common`` runs in ascending frequency order, and ``common_size``, the number of shingles in the common runs.
    """
    is_rare = col("holders") <= layout.rare_holders
    doc_runs_df = (
        runs_df.repartition("doc_id")
        .groupBy("doc_id", "run", "holders", "first_holder")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("doc_id")
        .agg(
            collect_list(when(is_rare, struct("first_holder", "run", "weight"))).alias(
                "rare"
            ),
            collect_list(when(~is_rare, struct("holders", "run", "weight"))).alias(
                "common"
            ),
            F.sum(when(is_rare, 0).otherwise(col("weight"))).alias("common_size"),
            F.sum("weight").alias("shared"),
        )
    )
    sets_df = doc_runs_df.join(sizes_df, "doc_id").filter(
        similarity.could_link(col("shared"), col("size"))
    )
    return save(
        sets_df.drop("shared").withColumn("common", sort_array("common")),
        rare_runs=F.sum(size("rare")),
    )


def partial_overlaps(sets: Saved, similarity: Similarity, layout: Layout) -> DataFrame:
    """Compute the rare-run ``overlap`` per ``fragment`` for each pair of similarly sized sets ``a`` and ``b``.

    Rare runs are hash-partitioned by ``first_holder``. This keeps the runs shared by a group of near duplicates in a
    few fragments, regardless of the total fragment count. A rare run occurs in at most ``rare_holders`` sets.
    """
    num_tasks = estimate_task_count(
        sets.rows.sparkSession,
        (sets.measures["rare_runs"] or 0) * layout.rare_holders / 2,
    )
    doc_struct = struct("doc_id", "size", "common_size", "copies").alias("holder")
    return (
        sets.rows.select(doc_struct, inline("rare"))
        .withColumn(
            "fragment", pmod(xxhash64("first_holder"), lit(num_tasks)).cast("int")
        )
        .repartitionById(num_tasks, "fragment")
        .groupBy("fragment", "first_holder", "run", "weight")
        .agg(sort_array(collect_list("holder")).alias("holders"))
        .select(
            "fragment", "weight", "holders", posexplode("holders").alias("place", "a")
        )
        .withColumn(
            "b", explode(F.slice("holders", col("place") + 2, layout.rare_holders))
        )
        .filter(
            similarity.could_link(
                least("a.size", "b.size"), greatest("a.size", "b.size")
            )
        )
        .groupBy("fragment", "a", "b")
        .agg(F.sum("weight").alias("overlap"))
    )


def links_with_rare_shingles(
    sets: Saved, similarity: Similarity, layout: Layout
) -> DataFrame:
    """Return the links that depend on rare shingles, in both directions, as ``doc_id``, ``partner`` and ``links``.

    ``links`` is the number of documents the partner represents. The common runs form the last fragment and are
    compared only for pairs that can still reach the threshold given their overlap in the other fragments.
    """

    def is_match(overlap: Column) -> Column:
        return similarity.links(overlap, col("a.size"), col("b.size"))

    def select_common_runs(side: str) -> DataFrame:
        weights = map_from_arrays("common.run", "common.weight")
        return sets.rows.select(
            col("doc_id").alias(f"id_{side}"), weights.alias(f"of_{side}")
        )

    shared_weights = map_zip_with(
        "of_a", "of_b", lambda _, a, b: when(a == b, a).otherwise(0)
    )
    common_overlap = aggregate(
        map_values(shared_weights), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    is_new_link = let(
        common_overlap,
        lambda common: is_match(col("overlap") + common) & ~is_match(common),
    )
    pairs_df = (
        partial_overlaps(sets, similarity, layout)
        .groupBy("a", "b")
        .agg(F.sum("overlap").alias("overlap"))
        .filter(is_match(col("overlap") + least("a.common_size", "b.common_size")))
        .join(select_common_runs("a"), col("a.doc_id") == col("id_a"))
        .join(select_common_runs("b"), col("b.doc_id") == col("id_b"))
        .filter(is_new_link)
    )
    return pairs_df.selectExpr(
        "stack(2, id_a, id_b, b.copies, id_b, id_a, a.copies) AS (doc_id, partner, links)"
    )
