"""Partition sizing for high fan-out stages, and salting of skewed keys into blocks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from kithmark.functions.names import column_named, unique_column_name
from kithmark.plans.scratch import Saved, materialize, save
from kithmark.sources import filesystem

ROWS_PER_TASK = 4_000_000
MAX_TASKS = 100_000

_MIN_BYTES_PER_TASK = 64 * 1024
_SPLITTABLE_BYTES_PER_CORE = 8 * 1024 * 1024


def estimate_task_count(
    spark: SparkSession, num_rows: float, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Estimate the task count for a stage that outputs ``num_rows`` rows, rounded up to full task waves.

    Adaptive query execution sizes tasks by input bytes, which is a poor estimate for a stage that
    explodes a list into all of its pairs.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = max(1, math.ceil(num_rows / rows_per_task / cores))
    return min(waves * cores, MAX_TASKS)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across the available cores before CPU-intensive work.

    Spark reads such an input in one or two tasks. Larger inputs are split automatically and are not
    shuffled.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return df
    size = sum(filesystem.size_bytes(spark, filesystem.from_uri(uri)) for uri in files)
    num_tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if len(files) < num_tasks and size < cores * _SPLITTABLE_BYTES_PER_CORE
        else df
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], block_size: int, weight: Column | None = None
) -> DataFrame | None:
    """Return the keys whose row count or total weight exceeds ``block_size``, or None if there are none.

    ``blocks`` is the block count each key needs. It is a power of two so that the blocks of any two keys nest.
    """
    sizes = df.groupBy(*keys).agg(
        (count("*") if weight is None else F.sum(weight)).alias("size")
    )
    block_count = F.pow(2, ceil(log2(col("size") / block_size))).cast("int")
    skewed_keys = save(
        sizes.filter(col("size") > block_size).select(
            *keys, block_count.alias("blocks")
        )
    )
    return skewed_keys.for_join() if skewed_keys.count else None


def with_block_count(
    df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame | None
) -> DataFrame:
    """Add ``blocks`` from the result of :func:`find_skewed_keys`, defaulting to 1 for all other keys."""
    if skewed_keys is None:
        return df.withColumn("blocks", lit(1))
    return df.join(skewed_keys, list(keys), "left").withColumn(
        "blocks", coalesce("blocks", lit(1))
    )


def assign_block(*cols: Column | str, blocks: str = "blocks") -> Column:
    """Assign each row a block ID using a deterministic hash that is stable across task retries."""
    return pmod(xxhash64(*cols), col(blocks)).cast("int")


def explode_blocks(blocks: str = "blocks") -> Column:
    """Generate one row per block ID."""
    return explode(sequence(lit(0), col(blocks) - 1))


def skew_aware_join(
    df: DataFrame,
    lookup: Saved,
    keys: Sequence[str],
    how: str = "inner",
    block_size: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a materialized lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise the join keys of ``df`` are counted first, skewed
    keys are salted by row hash, and the matching lookup rows are replicated for each salt value.
    ``how`` must be an inner join or any kind of left join.
    """
    if lookup.is_small():
        return df.join(broadcast(lookup.rows), list(keys), how)
    keys_df = df.select(*(col(name).alias(f"key_{i}") for i, name in enumerate(keys)))
    skewed_keys = find_skewed_keys(keys_df, keys_df.columns, block_size)
    if skewed_keys is None:
        return df.join(lookup.rows, list(keys), how)

    salt_col = unique_column_name("block", df, lookup.rows)
    skewed_keys = skewed_keys.toDF(*keys, salt_col)
    hash_cols = [
        column_named(f.name)
        for f in df.schema
        if isinstance(f.dataType, NumericType | StringType)
    ]

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        counted_df = side.join(skewed_keys, list(keys), "left").withColumn(
            salt_col, coalesce(salt_col, lit(1))
        )
        return counted_df.withColumn(salt_col, salt)

    salted_df = add_salt(df, assign_block(*keys, *hash_cols, blocks=salt_col))
    return salted_df.join(
        add_salt(lookup.rows, explode_blocks(salt_col)), [*keys, salt_col], how
    ).drop(salt_col)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile: int = 1024,
    matches_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform an inner equi-join on keys that may be heavily skewed on both sides.

    Each key's cross product is split into tiles of about ``tile`` by ``tile`` rows, and the task
    count is scaled to the number of output rows. Both inputs are read twice, and their non-key
    columns must have distinct names.
    """
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    key_counts = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            count_if("_left").alias("_lefts"), count_if(~col("_left")).alias("_rights")
        )
        .filter("_lefts > 0 AND _rights > 0")
    )
    num_matches, max_rows_per_key = key_counts.agg(
        F.sum(col("_lefts").cast("double") * col("_rights")),
        F.max(greatest("_lefts", "_rights")),
    ).first()
    num_tasks = estimate_task_count(
        left.sparkSession, num_matches or 0, matches_per_task
    )
    if (max_rows_per_key or 0) <= tile:
        return left.repartition(num_tasks, *keys).join(
            right.repartition(num_tasks, *keys), list(keys)
        )

    grid_sizes = key_counts.filter(greatest("_lefts", "_rights") > tile).select(
        *keys,
        ceil(col("_lefts") / tile).cast("int").alias("_rows"),
        ceil(col("_rights") / tile).cast("int").alias("_columns"),
    )
    tile_keys = [*keys, "_row", "_column"]

    def partition_by_tile(
        side: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        return (
            side.join(grid_sizes, list(keys), "left")
            .fillna(1, ["_rows", "_columns"])
            .withColumn(hash_axis, assign_block(*side.columns, blocks=f"{hash_axis}s"))
            .withColumn(replication_axis, explode_blocks(f"{replication_axis}s"))
            .drop("_rows", "_columns")
            .repartition(num_tasks, *tile_keys)
        )

    joined_df = partition_by_tile(left, "_row", "_column").join(
        partition_by_tile(right, "_column", "_row"), tile_keys
    )
    return joined_df.drop("_row", "_column")
