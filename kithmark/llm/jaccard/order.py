"""Build shingle sets and group their shingles into the runs of the global order."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, pmod, xxhash64

from kithmark.llm.batches import map_batches, apply_batch_udf
from kithmark.llm.expressions import with_struct_fields
from kithmark.llm.jaccard.settings import Layout
from kithmark.llm.words import ngram_hashes, concat_ranges, runs, split_at_spaces
from kithmark.plans.partitioning import estimate_task_count

_RUNS_SCHEMA = (
    "doc_id bigint, run bigint, holders bigint, first_holder bigint, weight bigint"
)


def fingerprint_sets(df: DataFrame, shingle_size: int) -> DataFrame:
    """Compute the ``size`` and 128-bit ``fingerprint`` of each document's shingle set. Equal sets hash the same."""

    def hash_sets(batch: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(batch, shingle_size)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), pa.array(digests, pa.binary())], ["size", "fingerprint"]
        )

    return with_struct_fields(
        df, apply_batch_udf(df, "text", hash_sets, "size bigint, fingerprint binary")
    ).drop("text")


def shared_runs(
    df: DataFrame, shingle_size: int, total_shingles: int, layout: Layout
) -> DataFrame:
    """Return the shingles each document shares with others, grouped into runs. ``total_shingles`` may be an estimate.

    Each row has ``doc_id``, ``run``, ``holders`` (document frequency), ``first_holder`` and ``weight``. For a given
    document and run, the weights sum to the number of shingles in the run.

    Shingles are hash-partitioned into slices and shuffled as packed arrays. To avoid skew, hot shingles are
    partitioned by document ID instead, and each forms its own run with an estimated document frequency.
    """
    num_tasks = estimate_task_count(
        df.sparkSession, total_shingles, layout.task_shingles
    )
    num_slices = num_tasks * max(
        1, -(-total_shingles // (num_tasks * layout.task_shingles))
    )
    hot_keys, hot_freqs = _hot_shingles(df, shingle_size, layout)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = _shingle_sets(batch["text"], shingle_size)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            is_hot = _is_hot_shingle(shingles, hot_keys)
            slice_ids = shingles % num_slices
            slice_ids[is_hot] = _hash_ids(doc_ids[is_hot]) % num_slices
            order = np.argsort(
                slice_ids.astype(np.min_scalar_type(num_slices)), kind="stable"
            )
            starts, _ = runs(slice_ids[order])
            if len(starts):
                packed = (
                    [part.tobytes() for part in np.split(v[order], starts[1:])]
                    for v in (shingles, doc_ids)
                )
                yield pa.record_batch(
                    [slice_ids[order[starts]], *packed],
                    ["slice", "shingles", "holders"],
                )

    def build_runs(table: pa.Table) -> pa.Table:
        unpacked = (
            np.frombuffer(b"".join(table[name].to_pylist()), np.int64)
            for name in ("shingles", "holders")
        )
        return _merge_shingles_into_runs(*unpacked, hot_keys, hot_freqs)

    packed_df = map_batches(
        df, partition_shingles, "slice bigint, shingles binary, holders binary"
    )
    shuffled_df = packed_df.select(
        (col("slice") % num_tasks).cast("int").alias("task"), "*"
    ).repartitionById(num_tasks, "task")
    return shuffled_df.groupBy("task", "slice").applyInArrow(build_runs, _RUNS_SCHEMA)


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus per-text offsets."""
    words = split_at_spaces(texts)
    word_counts = np.diff(words.bounds())
    # Zero-pad each text so that shingles never cross text boundaries and a short text still yields one shingle.
    starts = words.bounds()[:-1] + (shingle_size - 1) * np.arange(len(word_counts))
    padded = np.zeros(
        word_counts.sum() + (shingle_size - 1) * len(word_counts), np.uint64
    )
    padded[concat_ranges(starts, word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = ngram_hashes(padded, shingle_size).view(np.int64)[
        concat_ranges(starts, shingle_counts)
    ]
    offsets = np.append(0, np.cumsum(shingle_counts))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return shingles[unique_idx], np.searchsorted(unique_idx, offsets)


def _hot_shingles(
    df: DataFrame, shingle_size: int, layout: Layout
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_hot`` hot shingles, sorted by hash, with document frequencies estimated from a sample."""

    def extract_shingles(batch: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(batch, shingle_size)
        return pa.ListArray.from_arrays(offsets, shingles)

    sample_df = df.filter(pmod(xxhash64("doc_id"), lit(layout.probe_every)) == 0)
    shingles_df = sample_df.select(
        apply_batch_udf(sample_df, "text", extract_shingles, "array<bigint>").alias(
            "shingles"
        )
    )
    counts_df = (
        shingles_df.select(explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    frequent_df = counts_df.filter(col("count") >= layout.hot_probes).orderBy(
        desc("count"), "shingle"
    )
    hot_table = frequent_df.limit(layout.max_hot).toArrow().sort_by("shingle")
    doc_freqs = np.maximum(
        hot_table["count"].to_numpy() * layout.probe_every, layout.rare_holders + 1
    )
    return hot_table["shingle"].to_numpy(), doc_freqs


def _is_hot_shingle(shingles: np.ndarray, hot_keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the shingles present in ``hot_keys``, which must be sorted."""
    if not len(hot_keys):
        return np.zeros(len(shingles), bool)
    return hot_keys.take(np.searchsorted(hot_keys, shingles), mode="clip") == shingles


def _merge_shingles_into_runs(
    shingles: np.ndarray,
    doc_ids: np.ndarray,
    hot_keys: np.ndarray,
    hot_freqs: np.ndarray,
) -> pa.Table:
    """Merge shingles that occur in the same documents into runs, keyed by the sum of the document ID hashes."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = doc_ids[order]
    starts, lengths = runs(shingles)
    is_hot = _is_hot_shingle(shingles[starts], hot_keys)
    is_shared = is_hot | (lengths > 1)
    shingles, lengths, is_hot = (
        shingles[starts[is_shared]],
        lengths[is_shared],
        is_hot[is_shared],
    )
    doc_ids = doc_ids[concat_ranges(starts[is_shared], lengths)]
    starts = np.cumsum(lengths) - lengths

    run_ids = np.where(is_hot, shingles, np.add.reduceat(_hash_ids(doc_ids), starts))
    min_doc_ids = np.where(is_hot, 0, np.minimum.reduceat(doc_ids, starts))
    doc_freqs = lengths.copy()
    doc_freqs[is_hot] = hot_freqs[np.searchsorted(hot_keys, shingles[is_hot])]
    run_ids, indices, weights = np.unique(
        run_ids, return_index=True, return_counts=True
    )
    per_run = {
        "run": run_ids,
        "holders": doc_freqs[indices],
        "first_holder": min_doc_ids[indices],
        "weight": weights,
    }
    per_doc = {
        name: np.repeat(values, lengths[indices]) for name, values in per_run.items()
    }
    return pa.table(
        {"doc_id": doc_ids[concat_ranges(starts[indices], lengths[indices])], **per_doc}
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash each ID with the SplitMix64 mixing function."""
    mixed = ids.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> np.uint64(31)).view(np.int64)
