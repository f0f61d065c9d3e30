"""Find links based on common shingles alone, without materializing a row per pair."""

import operator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    size,
)

from kithmark.llm.expressions import prefix_scan
from kithmark.llm.jaccard.settings import Layout, Similarity
from kithmark.plans.partitioning import (
    assign_block,
    explode_blocks,
    skew_aware_join,
    estimate_task_count,
    tiled_join,
)
from kithmark.plans.scratch import materialize, save

_TILES_PER_TASK = 256


def links_by_common_shingles(
    sets_df: DataFrame, similarity: Similarity, layout: Layout
) -> DataFrame:
    """Return ``doc_id``, a ``partner`` in the same component, and a partial ``links`` count to be summed per set.

    Sets are grouped by their *anchor*, the smallest common run ID, which similar sets usually share.
    Groups are split into blocks of bounded size, and two blocks form a tile if their groups may contain a match.
    """
    candidates_df = sets_df.filter(
        similarity.could_link(col("common_size"), col("size"))
    ).selectExpr(
        "doc_id",
        "size",
        "copies",
        "common_size",
        "common.run AS runs",
        "common.weight AS weights",
    )
    candidates_df = candidates_df.withColumn("anchor", array_min("runs"))
    blocks_needed = greatest(
        count("*") / layout.block_sets, F.sum(size("runs")) / layout.block_runs
    )
    groups = save(
        candidates_df.groupBy("anchor").agg(
            ceil(blocks_needed).cast("int").alias("blocks")
        )
    )
    if not groups.count:
        return candidates_df.selectExpr(
            "doc_id", "doc_id AS partner", "copies AS links"
        ).limit(0)

    candidates_df = skew_aware_join(candidates_df, groups, ["anchor"])
    tile_count = F.sum(col("blocks").cast("double") * col("other_blocks")) / 2
    group_pairs = save(
        _candidate_group_pairs(candidates_df, similarity), tiles=tile_count
    )
    block_key = array("anchor", assign_block("doc_id"))
    other_block_key = array("other_anchor", "other_block")
    members_df = (
        skew_aware_join(candidates_df, group_pairs, ["anchor", "blocks"])
        .withColumn("other_block", explode_blocks("other_blocks"))
        .withColumns(
            {
                "left": least(block_key, other_block_key),
                "right": greatest(block_key, other_block_key),
            }
        )
        .withColumns(
            {"is_left": block_key == col("left"), "is_right": block_key == col("right")}
        )
        .select(
            "left",
            "right",
            "is_left",
            "is_right",
            "doc_id",
            "size",
            "copies",
            "runs",
            "weights",
        )
    )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        return _links_in_tile(
            tile.filter(tile["is_left"]),
            tile.filter(tile["is_right"]),
            similarity,
            layout,
        )

    num_tasks = estimate_task_count(
        sets_df.sparkSession, group_pairs.measures["tiles"], _TILES_PER_TASK
    )
    tiles = members_df.repartition(num_tasks, "left", "right").groupBy("left", "right")
    return tiles.applyInArrow(
        compare_blocks, "doc_id bigint, partner bigint, links bigint"
    )


def _candidate_group_pairs(
    candidates_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the group pairs whose set prefixes share a run, in both directions and including self-pairs.

    This is prefix filtering: from the first run that two matching sets share, both have enough shingles remaining
    to meet the threshold. A set's prefix consists of the runs for which that holds.
    """
    cumulative_weights = prefix_scan(col("weights"), operator.add)
    skippable = F.filter(
        cumulative_weights,
        lambda x: similarity.could_link(col("common_size") - x, col("size")),
    )
    prefix = F.slice("runs", 1, size(skippable) + 1)
    keys_df = materialize(
        candidates_df.select(
            explode(prefix).alias("run"), "anchor", "blocks"
        ).distinct()
    )
    return (
        tiled_join(
            keys_df, keys_df.toDF("run", "other_anchor", "other_blocks"), ["run"]
        )
        .drop("run")
        .distinct()
    )


def _links_in_tile(
    left: pa.Table, right: pa.Table, similarity: Similarity, layout: Layout
) -> pa.Table:
    ids_a = left["doc_id"].to_numpy()
    ids_b = right["doc_id"].to_numpy()
    overlaps = _summed_overlaps(left, right, layout.fragment_runs)
    is_self_pair = ids_a[:, None] == ids_b
    adjacency = (
        similarity.links(
            overlaps, left["size"].to_numpy()[:, None], right["size"].to_numpy()
        )
        & ~is_self_pair
    )
    link_counts = np.concatenate(
        [adjacency @ right["copies"].to_numpy(), left["copies"].to_numpy() @ adjacency]
    )
    partner_ids = np.concatenate(
        _min_reachable_ids(adjacency | is_self_pair, ids_a, ids_b)
    )
    result = pa.table(
        {
            "doc_id": np.concatenate([ids_a, ids_b]),
            "partner": partner_ids,
            "links": link_counts,
        }
    )
    # When a block is compared with itself, the right side duplicates the left.
    return (result.slice(0, len(ids_a)) if is_self_pair.any() else result).filter(
        pc.field("links") > 0
    )


def _summed_overlaps(left: pa.Table, right: pa.Table, fragment_runs: int) -> np.ndarray:
    """Compute the pairwise overlaps of the left and right sets by summing one matrix product per fragment."""
    postings = [_build_postings(left), _build_postings(right)]
    shared_run_ids = np.intersect1d(postings[0][0], postings[1][0])
    overlaps = np.zeros((left.num_rows, right.num_rows))
    for start in range(0, len(shared_run_ids), fragment_runs):
        fragment = shared_run_ids[start : start + fragment_runs]
        a, b = (
            _build_weight_matrix(fragment, n, *side)
            for n, side in zip(overlaps.shape, postings, strict=True)
        )
        overlaps += a @ np.sign(b).T
    return overlaps


def _build_postings(sets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the sets into arrays of run IDs, row indices and weights, sorted by run ID."""
    run_ids = pc.list_flatten(sets["runs"]).to_numpy()
    row_idx = np.repeat(
        np.arange(sets.num_rows), pc.list_value_length(sets["runs"]).to_numpy()
    )
    order = np.argsort(run_ids)
    return (
        run_ids[order],
        row_idx[order],
        pc.list_flatten(sets["weights"]).to_numpy()[order],
    )


def _build_weight_matrix(
    fragment: np.ndarray,
    num_sets: int,
    run_ids: np.ndarray,
    row_idx: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Build a weight matrix with one row per set and one column per run in the fragment."""
    span = slice(
        np.searchsorted(run_ids, fragment[0]),
        np.searchsorted(run_ids, fragment[-1], "right"),
    )
    col_idx = np.searchsorted(fragment, run_ids[span])
    in_fragment = fragment[col_idx] == run_ids[span]
    matrix = np.zeros((num_sets, len(fragment)))
    matrix[row_idx[span][in_fragment], col_idx[in_fragment]] = weights[span][
        in_fragment
    ]
    return matrix


def _min_reachable_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the smallest ID reachable within the tile from each left and right set, using label propagation."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right,
            np.where(adjacency, left[:, None], sentinel).min(axis=0, initial=sentinel),
        )
        new_left = np.minimum(
            left, np.where(adjacency, right, sentinel).min(axis=1, initial=sentinel)
        )
        if np.array_equal(new_left, left):
            return left, right
        left = new_left
