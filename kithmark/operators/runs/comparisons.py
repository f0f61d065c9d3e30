"""Performance comparisons between methods: overall, by dataset and by input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from kithmark.functions.runs import BYTES_PER_MIB, size_class
from kithmark.operators.runs.statistics import (
    BY_DATASET_AND_METHOD,
    EXECUTION_TIME_COLUMN,
    compute_mean_times,
    filter_timed_runs,
)
from kithmark.plans.ordering import with_row_number, top_k_per_group
from kithmark.plans.partitioning import tiled_join
from kithmark.plans.scratch import materialize

# The word-count methods that a campaign compares.
METHODS = ("hadoop", "spark", "linux")


def build_dataset_matrix(
    runs: DataFrame, methods: Sequence[str] = METHODS
) -> DataFrame:
    """Pivot each dataset's mean times by method, using 0 if missing. ``slot`` numbers datasets by name."""
    means = [
        coalesce(
            avg(when(col("method") == method, col(EXECUTION_TIME_COLUMN))), lit(0.0)
        ).alias(f"{method}_seconds")
        for method in methods
    ]
    matrix = filter_timed_runs(runs).groupBy("dataset").agg(*means)
    return with_row_number(matrix, ["dataset"]).select(
        "dataset", col("slot").cast("int"), *matrix.columns[1:]
    )


def compute_speedups(runs: DataFrame) -> DataFrame:
    """Compute the ``speedup`` of each ``method``, using every other method as a ``baseline``."""
    means = materialize(
        compute_mean_times(runs).select(lit(0).alias("all"), "method", "mean_seconds")
    )
    return (
        tiled_join(means, means.toDF("all", "baseline", "baseline_seconds"), ["all"])
        .filter("method != baseline")
        .select(
            "method",
            "baseline",
            try_divide("baseline_seconds", "mean_seconds").alias("speedup"),
        )
    )


def find_fastest_methods(runs: DataFrame) -> DataFrame:
    """Return each dataset's fastest method and its speedup over the runner-up.

    Means are compared at microsecond precision, and ties are broken by method name.
    """
    top_two_methods = top_k_per_group(
        compute_mean_times(runs, BY_DATASET_AND_METHOD),
        ["dataset"],
        [F.round("mean_seconds", 6), "method"],
        2,
    )

    def get_value_at_rank(rank: int, column: str):
        return F.max(when(col("slot") == rank, col(column)))

    return top_two_methods.groupBy("dataset").agg(
        get_value_at_rank(1, "method").alias("method"),
        get_value_at_rank(1, "mean_seconds").alias("mean_seconds"),
        get_value_at_rank(2, "method").alias("runner_up"),
        try_divide(
            get_value_at_rank(2, "mean_seconds"), get_value_at_rank(1, "mean_seconds")
        ).alias("speedup"),
    )


def compare_by_size_class(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute run count, mean time and throughput (``mib_per_second``) by input size class and method."""
    totals = (
        filter_timed_runs(runs)
        .groupBy(*BY_DATASET_AND_METHOD)
        .agg(count("*").alias("runs"), F.sum(EXECUTION_TIME_COLUMN).alias("seconds"))
    )
    total_mib = F.sum(col("size_bytes") / BYTES_PER_MIB * col("runs"))
    return (
        totals.join(catalog, "dataset", "left")
        .groupBy(size_class(col("size_bytes")).alias("size_class"), "method")
        .agg(
            F.sum("runs").alias("runs"),
            (F.sum("seconds") / F.sum("runs")).alias("mean_seconds"),
            try_divide(total_mib, F.sum("seconds")).alias("mib_per_second"),
        )
    )
