"""Ranking, row numbering and running totals that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from kithmark.plans.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank as ``slot``.

    Spark limits each input partition to ``k`` rows per group before the shuffle.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("slot", row_number).filter(col("slot") <= k)


def with_running_total(
    df: DataFrame, weight: Column, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number (``place``), inclusive cumulative weight (``running``) and ``group_total``.

    The sort key must be unique within a group. Rows are range-partitioned about evenly, so a large
    group spans many tasks. Sums are computed within each partition and then offset by the group's
    totals from other partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(
            {
                "_range": spark_partition_id(),
                "_group": struct(lit(0), *by),
                "_weight": weight,
            }
        )
    )
    window = Window.partitionBy("_range", "_group").orderBy(*order_by)
    local_totals = {
        "place": count("*").over(_cumulative_frame(window)),
        "running": F.sum("_weight").over(_cumulative_frame(window)),
        "group_total": F.sum("_weight").over(_unbounded_frame(window)),
    }
    global_totals = (
        (col(name) + coalesce(f"_{name}", lit(0))).alias(name) for name in local_totals
    )
    return (
        partitioned_df.withColumns(local_totals)
        .join(
            broadcast(_compute_partition_offsets(partitioned_df)),
            ["_range", "_group"],
            "left",
        )
        .select(*df.columns, *global_totals)
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``slot``, the 1-based bigint row number within each group. The sort order must have no ties."""
    return with_running_total(df, lit(1), order_by, by).select(
        *df.columns, col("place").alias("slot")
    )


def with_presorted_row_number(sorted_df: DataFrame) -> DataFrame:
    """Add ``slot``, the 1-based row number, to an already sorted DataFrame without reshuffling it."""
    id_columns = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    indexed_df = materialize(sorted_df.withColumns(id_columns))
    partition_stats = indexed_df.groupBy("_range").agg(
        count("*").alias("_size"), F.max("_row").alias("_last")
    )
    # The global window and the broadcast only hold one row per partition.
    cumulative_count = F.sum("_size").over(_cumulative_frame(Window.orderBy("_range")))
    offsets = partition_stats.select(
        "_range", (cumulative_count - col("_last")).alias("_shift")
    )
    return indexed_df.join(broadcast(offsets), "_range").select(
        *sorted_df.columns, expr("_row + _shift AS slot")
    )


def _compute_partition_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Compute per-partition row and weight offsets for groups that span multiple partitions.

    Only a partition's first and last groups can be split, so the result has at most two rows per partition.
    """
    window = Window.partitionBy("_group").orderBy("_range")
    size, weight = col("_size"), col("_weight")
    return (
        partitioned_df.groupBy("_range", "_group")
        .agg(count("*").alias("_size"), F.sum("_weight").alias("_weight"))
        .select(
            "_range",
            "_group",
            (F.sum(size).over(_cumulative_frame(window)) - size).alias("_place"),
            (F.sum(weight).over(_cumulative_frame(window)) - weight).alias("_running"),
            (F.sum(weight).over(_unbounded_frame(window)) - weight).alias(
                "_group_total"
            ),
            count("*").over(_unbounded_frame(window)).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
