"""Linear model of each method's run time: startup overhead plus a cost per MiB of input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from kithmark.functions.runs import BYTES_PER_MIB
from kithmark.operators.runs.statistics import EXECUTION_TIME_COLUMN, filter_timed_runs


def fit(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fit a least-squares regression for each method with at least two distinct known input sizes."""
    sizes = catalog.dropna(subset="size_bytes").select(
        "dataset", (col("size_bytes") / BYTES_PER_MIB).alias("mib")
    )
    return (
        filter_timed_runs(runs)
        .join(sizes, "dataset")
        .groupBy("method")
        .agg(
            count("*").alias("runs"),
            regr_intercept(EXECUTION_TIME_COLUMN, "mib").alias("overhead_seconds"),
            regr_slope(EXECUTION_TIME_COLUMN, "mib").alias("seconds_per_mib"),
            when(
                F.min(EXECUTION_TIME_COLUMN) < F.max(EXECUTION_TIME_COLUMN),
                regr_r2(EXECUTION_TIME_COLUMN, "mib"),
            ).alias("r_squared"),
            (F.min("mib") < F.max("mib")).alias("has_slope"),
        )
        .filter("has_slope")
        .drop("has_slope")
    )


def predict(coefficients: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` based on ``method`` and ``size_bytes``, or null if either is unknown."""
    seconds = (
        col("overhead_seconds")
        + col("seconds_per_mib") * col("size_bytes") / BYTES_PER_MIB
    )
    model_params = coefficients.select("method", "overhead_seconds", "seconds_per_mib")
    return runs.join(model_params, "method", "left").select(
        *runs.columns, seconds.alias("predicted_seconds")
    )


def break_even(coefficients: DataFrame) -> DataFrame:
    """Compute the input size above which each method is faster than the lowest-overhead ``baseline`` method.

    ``break_even_mib`` is null if a method never breaks even because its cost per MiB is at least the baseline's.
    """
    sort_key = struct("overhead_seconds", "seconds_per_mib", "method")
    with_baseline = coefficients.withColumn(
        "quickest", coefficients.agg(F.min(sort_key)).scalar()
    )
    extra_overhead = col("overhead_seconds") - col("quickest.overhead_seconds")
    savings_per_mib = col("quickest.seconds_per_mib") - col("seconds_per_mib")
    return with_baseline.filter("method != quickest.method").select(
        "method",
        col("quickest.method").alias("baseline"),
        when(savings_per_mib > 0, extra_overhead / savings_per_mib).alias(
            "break_even_mib"
        ),
    )


def time_remaining(
    coefficients: DataFrame, missing_runs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Estimate ``remaining_seconds`` per campaign and count its ``missing_runs`` and ``unpredicted_runs``.

    Runs with an unknown size or method have no prediction and add no time. Negative predictions are clipped to zero.
    """
    predicted_seconds = col("predicted_seconds")
    return (
        predict(coefficients, missing_runs.join(catalog, "dataset", "left"))
        .groupBy("campaign_id")
        .agg(
            count("*").alias("missing_runs"),
            count_if(predicted_seconds.isNull()).alias("unpredicted_runs"),
            F.sum(greatest(predicted_seconds, lit(0.0))).alias("remaining_seconds"),
        )
    )
