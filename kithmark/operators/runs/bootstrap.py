"""Bootstrap confidence intervals for mean run times."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    pandas_udf,
    sort_array,
    struct,
    var_pop,
    width_bucket,
    xxhash64,
)

from kithmark.operators.runs.statistics import (
    BY_DATASET_AND_METHOD,
    EXECUTION_TIME_COLUMN,
    filter_timed_runs,
)
from kithmark.plans.partitioning import skew_aware_join, estimate_task_count
from kithmark.plans.scratch import save

BINS = 24


def mean_intervals(
    runs: DataFrame,
    by: Sequence[str] = BY_DATASET_AND_METHOD,
    confidence: float = 0.95,
    resamples: int = 10_000,
) -> DataFrame:
    """Compute each group's ``runs``, ``mean_seconds`` and confidence interval (``low_seconds``, ``high_seconds``).

    Spark aggregates each group into a histogram with a mean and variance per bin. Each resample is
    then a single multinomial draw over the bins, so its cost is independent of the number of runs.
    Binning preserves the first two moments exactly and keeps outliers separate from other values.
    """
    times = filter_timed_runs(runs).select(*by, EXECUTION_TIME_COLUMN)
    group_stats = save(
        times.groupBy(*by).agg(
            count("*").alias("runs"),
            avg(EXECUTION_TIME_COLUMN).alias("mean_seconds"),
            F.min(EXECUTION_TIME_COLUMN).alias("least"),
            F.max(EXECUTION_TIME_COLUMN).alias("most"),
        )
    )
    bin_number = width_bucket(EXECUTION_TIME_COLUMN, "least", "most", lit(BINS))
    bins = (
        skew_aware_join(times, group_stats, by)
        .groupBy(*group_stats.rows.columns, bin_number.alias("bin"))
        .agg(
            count("*").alias("size"),
            avg(EXECUTION_TIME_COLUMN).alias("mean"),
            var_pop(EXECUTION_TIME_COLUMN).alias("variance"),
        )
    )
    histograms = (
        bins.repartition(
            estimate_task_count(
                runs.sparkSession, group_stats.count, rows_per_task=2_000
            ),
            *by,
        )
        .groupBy(*group_stats.rows.columns)
        .agg(sort_array(collect_list(struct("mean", "variance", "size"))).alias("bins"))
    )
    interval = _make_resampler(confidence, resamples)(
        "bins.size", "bins.mean", "bins.variance", xxhash64(*by)
    )

    def clamp_bound(index: int):
        return least(greatest(col("interval")[index], "least"), "most")

    return histograms.withColumn("interval", interval).select(
        *by,
        "runs",
        "mean_seconds",
        clamp_bound(0).alias("low_seconds"),
        clamp_bound(1).alias("high_seconds"),
    )


def _make_resampler(confidence: float, resamples: int):
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_interval(
        sizes: np.ndarray, means: np.ndarray, variances: np.ndarray, seed: int
    ) -> np.ndarray:
        rng = np.random.default_rng(abs(int(seed)))
        n = int(sizes.sum())
        draws = rng.multinomial(n, sizes / n, size=resamples)
        sums = (draws * means).sum(axis=1)
        std_devs = np.sqrt((draws * variances).sum(axis=1))
        return np.quantile(
            (sums + std_devs * rng.standard_normal(resamples)) / n, quantile_levels
        )

    @pandas_udf("array<double>")
    def compute_intervals(
        sizes: pd.Series, means: pd.Series, variances: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        return pd.Series(list(map(compute_interval, sizes, means, variances, seeds)))

    return compute_intervals
