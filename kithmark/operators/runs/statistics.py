"""Counts, averages and distributions of run times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    when,
)

from kithmark.functions.runs import is_timed, succeeded
from kithmark.plans.partitioning import skew_aware_join
from kithmark.plans.quantiles import compute_exact_quantiles
from kithmark.plans.scratch import save

EXECUTION_TIME_COLUMN = "execution_time_seconds"
BY_METHOD = ("method",)
BY_DATASET_AND_METHOD = ("dataset", "method")


def filter_timed_runs(runs: DataFrame) -> DataFrame:
    """Return the successful runs with a finite execution time."""
    return runs.filter(is_timed())


def count_outcomes(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``total``, ``successful`` and ``failed`` runs. Unknown outcomes count as failures."""
    return runs.groupBy(*by).agg(
        count("*").alias("total"),
        count_if(succeeded()).alias("successful"),
        count_if(~succeeded()).alias("failed"),
    )


def compute_mean_times(runs: DataFrame, by: Sequence[str] = BY_METHOD) -> DataFrame:
    """Compute the number of timed ``runs`` and their ``mean_seconds`` for each group."""
    return (
        filter_timed_runs(runs)
        .groupBy(*by)
        .agg(count("*").alias("runs"), avg(EXECUTION_TIME_COLUMN).alias("mean_seconds"))
    )


def summarize_times(runs: DataFrame, by: Sequence[str] = BY_METHOD) -> DataFrame:
    """Compute each group's ``mean``, exact ``median``, population ``std``, ``min`` and ``max`` time."""
    summary_stats = (
        filter_timed_runs(runs)
        .groupBy(*by)
        .agg(
            avg(EXECUTION_TIME_COLUMN).alias("mean"),
            stddev_pop(EXECUTION_TIME_COLUMN).alias("std"),
            F.min(EXECUTION_TIME_COLUMN).alias("min"),
            F.max(EXECUTION_TIME_COLUMN).alias("max"),
        )
    )
    medians = compute_exact_quantiles(
        filter_timed_runs(runs), by, EXECUTION_TIME_COLUMN, {"median": 0.5}
    )
    return summary_stats.join(medians, list(by)).select(
        *by, "mean", "median", "std", "min", "max"
    )


def compute_box_plot_stats(runs: DataFrame, by: Sequence[str] = BY_METHOD) -> DataFrame:
    """Compute each group's box plot statistics: quartiles, whiskers and number of ``outliers``.

    Outliers fall outside the Tukey fences, 1.5 * IQR below Q1 and above Q3. Each whisker extends to
    the most extreme time within its fence, but never ends inside the box.
    """
    time = col(EXECUTION_TIME_COLUMN)
    lower_fence = expr("q1 - 1.5 * (q3 - q1)")
    upper_fence = expr("q3 + 1.5 * (q3 - q1)")
    return (
        _with_quartiles(runs, by)
        .groupBy(*by, "q1", "median", "q3")
        .agg(
            count("*").alias("runs"),
            least("q1", F.min(when(time >= lower_fence, time))).alias("whisker_low"),
            greatest("q3", F.max(when(time <= upper_fence, time))).alias(
                "whisker_high"
            ),
            count_if(~time.between(lower_fence, upper_fence)).alias("outliers"),
        )
        .select(
            *by, "runs", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
        )
    )


def find_outliers(
    runs: DataFrame, by: Sequence[str] = BY_DATASET_AND_METHOD
) -> DataFrame:
    """Return runs more than a nanosecond outside their group's Tukey fences, labelled ``slow`` or ``fast``."""
    time = col(EXECUTION_TIME_COLUMN)
    margin = 1.5 * (col("q3") - col("q1")) + 1e-9
    side = when(time > col("q3") + margin, "slow").when(
        time < col("q1") - margin, "fast"
    )
    return (
        _with_quartiles(runs, by)
        .select("run_id", *by, EXECUTION_TIME_COLUMN, "q1", "q3", side.alias("side"))
        .dropna(subset="side")
    )


def compute_approx_percentiles(
    runs: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate run time percentiles (``pct``) per method without sorting. Rank error is at most ``runs / accuracy``."""
    approx_times = percentile_approx(
        EXECUTION_TIME_COLUMN,
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    return (
        filter_timed_runs(runs)
        .groupBy("method")
        .agg(count("*").alias("runs"), approx_times.alias("times"))
        .select("method", "runs", posexplode("times").alias("place", "seconds"))
        .select(
            "method",
            get(lit(list(percentiles)), "place").alias("pct"),
            "runs",
            "seconds",
        )
    )


def _with_quartiles(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    quartiles = compute_exact_quantiles(
        filter_timed_runs(runs),
        by,
        EXECUTION_TIME_COLUMN,
        {"q1": 0.25, "median": 0.5, "q3": 0.75},
    )
    return skew_aware_join(filter_timed_runs(runs), save(quartiles), by)
