"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when

from kithmark.plans.ordering import with_running_total


def compute_exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with a column for each named quantile of its non-null values.

    Quantile ``p`` is linearly interpolated at the 0-based position ``p(n-1)``. Spark's built-in
    ``percentile`` holds all of a group's distinct values in one task's memory. This function instead
    counts the occurrences of each value and ranks the values with a distributed sort.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("ties"))
    )
    cumulative_counts = with_running_total(value_counts, col("ties"), [value_col], by)

    def get_value_at(position: Column) -> Column:
        return F.max(
            when(
                position.between(expr("running - ties"), expr("running - 1")),
                col(value_col),
            )
        )

    def interpolate_quantile(p: float) -> Column:
        position = (col("group_total") - 1) * p
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_counts.groupBy(*by).agg(
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )
