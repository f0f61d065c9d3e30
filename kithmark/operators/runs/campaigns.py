"""Campaign progress and run trends over time.

A campaign runs each method several times on each of its datasets.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    stddev_pop,
    struct,
    to_date,
    try_divide,
    when,
)

from kithmark.functions.runs import is_timed, succeeded
from kithmark.operators.runs.comparisons import METHODS
from kithmark.operators.runs.statistics import (
    BY_DATASET_AND_METHOD,
    EXECUTION_TIME_COLUMN,
    filter_timed_runs,
)
from kithmark.plans.ordering import with_row_number, with_running_total

ITERATIONS = 3
PLANNED_RUN_KEY = ("campaign_id", "dataset", "method", "iteration")

_CHRONOLOGICAL_ORDER = ("finished_at", "run_id")


def find_missing_runs(
    runs: DataFrame, methods: Sequence[str] = METHODS, iterations: int = ITERATIONS
) -> DataFrame:
    """Return the planned runs that have not succeeded, with their number of ``attempts``."""
    planned_runs = []
    for method, iteration in product(methods, range(1, iterations + 1)):
        is_attempt = (col("method") == method) & (col("iteration") == iteration)
        planned_runs.append(
            struct(
                lit(method).alias("method"),
                lit(iteration).alias("iteration"),
                count_if(is_attempt).alias("attempts"),
                bool_or(is_attempt & succeeded()).alias("settled"),
            )
        )
    return (
        runs.groupBy("campaign_id", "dataset")
        .agg(array(*planned_runs).alias("plan"))
        .select("campaign_id", "dataset", inline("plan"))
        .filter(~col("settled"))
        .drop("settled")
    )


def current_attempts(attempts: DataFrame) -> DataFrame:
    """Return the latest attempt for each planned run, with the sum of its ``attempts`` column."""
    latest_attempt = F.max(
        struct(*_CHRONOLOGICAL_ORDER, EXECUTION_TIME_COLUMN, "success")
    )
    return (
        attempts.groupBy(*PLANNED_RUN_KEY)
        .agg(latest_attempt.alias("last"), F.sum("attempts").alias("attempts"))
        .select(*PLANNED_RUN_KEY, "last.*", "attempts")
    )


def campaign_progress(records: DataFrame) -> DataFrame:
    """Count each campaign's runs by outcome and sum the successful run times as ``total_seconds``."""
    return records.groupBy("campaign_id").agg(
        count("*").alias("total"),
        count_if(succeeded()).alias("successful"),
        count_if(~succeeded()).alias("failed"),
        F.sum(when(is_timed(), col(EXECUTION_TIME_COLUMN)).otherwise(0.0)).alias(
            "total_seconds"
        ),
    )


def compute_warm_up_effect(runs: DataFrame) -> DataFrame:
    """Compare each method's first iteration with later iterations in the same campaign and dataset.

    Only ``series`` with both first and later runs are included, with equal weight, so differences in
    the dataset mix are not mistaken for a cold start. ``slower_first`` counts the series whose
    first-iteration mean exceeds the later mean by more than a nanosecond.
    """
    time = col(EXECUTION_TIME_COLUMN)
    iteration = col("iteration")
    series_means = (
        filter_timed_runs(runs)
        .groupBy("campaign_id", *BY_DATASET_AND_METHOD)
        .agg(
            avg(when(iteration == 1, time)).alias("first"),
            avg(when(iteration > 1, time)).alias("later"),
        )
    )
    return (
        series_means.dropna(subset=["first", "later"])
        .groupBy("method")
        .agg(
            count("*").alias("series"),
            avg("first").alias("first_seconds"),
            avg("later").alias("later_seconds"),
            count_if(col("first") - col("later") > 1e-9).alias("slower_first"),
        )
    )


def compute_daily_statistics(runs: DataFrame) -> DataFrame:
    """Aggregate run counts, failures and timings by ``run_date`` and method. Supports streaming input."""
    time = when(is_timed(), col(EXECUTION_TIME_COLUMN))
    return runs.groupBy(to_date("finished_at").alias("run_date"), "method").agg(
        count("*").alias("total"),
        count_if(~succeeded()).alias("failed"),
        avg(time).alias("mean_seconds"),
        stddev_pop(time).alias("std_seconds"),
        F.max(time).alias("max_seconds"),
    )


def find_failure_streaks(runs: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed runs in each campaign.

    Uses gaps-and-islands grouping: failures in a streak share the same running count of successes.
    """
    outcomes = runs.select(
        "campaign_id", *_CHRONOLOGICAL_ORDER, succeeded().alias("success")
    )
    return (
        with_running_total(
            outcomes,
            col("success").cast("int"),
            _CHRONOLOGICAL_ORDER,
            by=["campaign_id"],
        )
        .filter(~col("success"))
        .groupBy("campaign_id", "running")
        .agg(
            min_by("run_id", "place").alias("first_run_id"),
            max_by("run_id", "place").alias("last_run_id"),
            count("*").alias("failures"),
        )
        .filter(col("failures") >= min_failures)
        .drop("running")
    )


def detect_slowdowns(
    runs: DataFrame, window_size: int = 10, factor: float = 1.5, block: int = 100_000
) -> DataFrame:
    """Find runs that took more than ``factor`` times the mean of the preceding ``window_size`` runs.

    Runs are numbered per dataset and method, then partitioned into blocks. Each block overlaps the
    end of the previous one, so the moving average over a long history can be computed in parallel.
    """
    if not 1 <= window_size <= block:
        raise ValueError("the history must hold at least one run and fit into a block")
    group_keys = BY_DATASET_AND_METHOD
    numbered_runs = with_row_number(
        filter_timed_runs(runs).select(
            *group_keys, *_CHRONOLOGICAL_ORDER, EXECUTION_TIME_COLUMN
        ),
        _CHRONOLOGICAL_ORDER,
        by=group_keys,
    )
    primary_block = expr(f"slot DIV {block}")
    overlap_block = expr(f"(slot + {window_size}) DIV {block}")
    baseline_window = (
        Window.partitionBy(*group_keys, "block")
        .orderBy("slot")
        .rowsBetween(-window_size, -1)
    )
    return (
        numbered_runs.withColumn(
            "block", explode(sequence(primary_block, overlap_block))
        )
        .withColumn(
            "baseline_seconds", avg(EXECUTION_TIME_COLUMN).over(baseline_window)
        )
        .filter(
            (col("block") == primary_block)
            & (col("slot") > window_size)
            & (col("baseline_seconds") > 0)
        )
        .select(
            "run_id",
            *group_keys,
            "baseline_seconds",
            try_divide(EXECUTION_TIME_COLUMN, "baseline_seconds").alias("slowdown"),
        )
        .filter(F.round("slowdown", 6) > factor)
    )
