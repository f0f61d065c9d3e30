"""Parse run logs into structured records and failure reports.

A run is successful if it exited with code 0 and printed a parseable time. Rows with the same
``run_id`` are duplicates. They are projected to a few small columns before deduplication, so full
logs are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode,
    split,
    when,
)

from kithmark.functions.runs import parse_execution_time
from kithmark.functions.text import is_blank, strip

RECORD_ID_COLUMNS = ("run_id", "dataset", "method", "iteration")


def parse_run_logs(
    logs: DataFrame, keep: Sequence[str] = RECORD_ID_COLUMNS
) -> DataFrame:
    """Parse logs into one record per run. Failed runs get a time of 0.0, even if they logged one."""
    runs = logs.select(*keep, _parse_execution_time().alias("time")).distinct()
    return runs.select(
        *keep,
        coalesce("time", lit(0.0)).alias("execution_time_seconds"),
        col("time").isNotNull().alias("success"),
    )


def failure_excerpts(logs: DataFrame, max_lines: int = 10) -> DataFrame:
    """Return the first ``max_lines`` lines of trimmed output for each failed run with non-empty output."""
    first_lines = F.slice(split(strip("output"), "\n", max_lines + 1), 1, max_lines)
    return (
        logs.filter((col("output") != "") & _parse_execution_time().isNull())
        .select(
            "run_id",
            "dataset",
            "method",
            posexplode(first_lines).alias("place", "line"),
        )
        .select(
            "run_id", (col("place") + 1).alias("line_no"), "dataset", "method", "line"
        )
        .distinct()
    )


def summarize_failure_causes(logs: DataFrame) -> DataFrame:
    """Count ``failures`` by method and ``cause``, with their ``share`` of the method's runs and first run id.

    The causes are ``no_exit_code``, ``exit_N``, ``no_output`` and ``no_time``.
    """
    exit_code = col("exit_code")
    cause = (
        when(exit_code.isNull(), "no_exit_code")
        .when(exit_code != 0, concat(lit("exit_"), exit_code.cast("string")))
        .when(is_blank("output"), "no_output")
        .when(parse_execution_time(col("output")).isNull(), "no_time")
    )
    cause_counts = (
        logs.select("run_id", "method", cause.alias("cause"))
        .distinct()
        .groupBy("method", "cause")
        .agg(count("*").alias("failures"), F.min("run_id").alias("first_run_id"))
    )
    share = col("failures") / F.sum("failures").over(Window.partitionBy("method"))
    return cause_counts.select(
        "method", "cause", "failures", share.alias("share"), "first_run_id"
    ).dropna(subset="cause")


def _parse_execution_time() -> Column:
    return when(col("exit_code") == 0, parse_execution_time(col("output")))
