"""Jobs that build records, summaries and comparisons from run logs and result files."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from kithmark.operators.runs import comparisons, statistics
from kithmark.operators.runs.logs import failure_excerpts, parse_run_logs
from kithmark.plans.scratch import materialize, save
from kithmark.sources import filesystem, run_formats
from kithmark.sources.filesystem import Paths
from kithmark.sources.outputs import write_table
from kithmark.sources.tables import read_table

logger = logging.getLogger(__name__)

_TIMING_COLUMNS = ("dataset", "method", statistics.EXECUTION_TIME_COLUMN, "success")


def export_run_records(
    spark: SparkSession, logs: Paths, output: str, with_ids: bool = True
) -> DataFrame:
    """Write one JSON record per run in a log table, and log the success and failure counts."""
    filesystem.check_job_paths(spark, logs, output)
    records = materialize(parse_run_logs(read_table(spark, logs, "run_logs")))
    run_formats.write_records(records if with_ids else records.drop("run_id"), output)
    logger.info(
        "total runs: %d, successful: %d, failed: %d",
        *statistics.count_outcomes(records).first(),
    )
    return records


def ingest_run_files(spark: SparkSession, source: Paths, output: str) -> DataFrame:
    """Write the records of JSON result files to ``records.parquet``, and broken files to ``quarantine.parquet``."""
    filesystem.check_job_paths(spark, source, output)
    parsed_df = materialize(
        run_formats.parse_run_files(run_formats.read_run_files(spark, source))
    )
    write_table(
        run_formats.get_rejected_files(parsed_df), f"{output}/quarantine.parquet"
    )
    return write_table(
        run_formats.get_accepted_records(parsed_df), f"{output}/records.parquet"
    )


def export_run_summary(
    spark: SparkSession, source: Paths, output: str, records: Paths = ()
) -> DataFrame:
    """Write per-method timing statistics as a single JSON object.

    ``source`` points to result files that each contain a JSON array, and ``records`` to JSON Lines
    such as the output of ``run-records``. Either may be omitted. Their runs are counted in the result
    as ``earlier_runs`` and ``new_runs``, respectively.
    """
    filesystem.check_job_paths(
        spark, [*filesystem.as_list(source), *filesystem.as_list(records)], output
    )
    input_dfs = (
        [_read_timing_records(spark, source).withColumn("is_new", lit(False))]
        if source
        else []
    )
    if records:
        new_runs_df = run_formats.read_records(spark, records).select(*_TIMING_COLUMNS)
        input_dfs.append(materialize(new_runs_df).withColumn("is_new", lit(True)))
    timed_runs_df = statistics.filter_timed_runs(
        reduce(DataFrame.union, input_dfs)
    ).dropna(subset="method")
    counts_df = timed_runs_df.groupBy("method").agg(
        count_if("is_new").alias("new_runs"),
        count_if(~col("is_new")).alias("earlier_runs"),
    )
    summary_df = materialize(
        counts_df.join(statistics.summarize_times(timed_runs_df), "method")
    )
    run_formats.write_summary(summary_df, output)
    return summary_df


def summarize_new_runs(
    spark: SparkSession, logs: Paths, results: Paths, folder: str
) -> DataFrame:
    """Save newly logged runs as ``records``, and summarize them with earlier result files in ``summary.json``."""
    filesystem.check_job_paths(
        spark, [*filesystem.as_list(logs), *filesystem.as_list(results)], folder
    )
    export_run_records(spark, logs, f"{folder}/records", with_ids=False)
    return export_run_summary(
        spark, results, f"{folder}/summary.json", records=f"{folder}/records"
    )


def compare_results(spark: SparkSession, source: Paths, folder: str) -> DataFrame:
    """Write chart data computed from JSON result files, and return it per dataset and method.

    Writes two JSON Lines outputs under ``folder``, sorted by name: ``dataset_means`` holds the mean
    times pivoted by method, and ``distribution`` holds the box plot statistics for each method.
    """
    filesystem.check_job_paths(spark, source, folder)
    records = _read_timing_records(spark, source).dropna(subset="method")
    box_stats_df = materialize(statistics.compute_box_plot_stats(records))
    runs_df = records.dropna(subset="dataset")
    run_formats.write_records(
        comparisons.build_dataset_matrix(runs_df).orderBy("slot"),
        f"{folder}/dataset_means",
    )
    run_formats.write_records(box_stats_df.orderBy("method"), f"{folder}/distribution")
    means_df = statistics.compute_mean_times(runs_df, statistics.BY_DATASET_AND_METHOD)
    return means_df.join(box_stats_df.drop("runs"), "method").select(
        *means_df.columns, *box_stats_df.columns[2:]
    )


def export_benchmark_report(spark: SparkSession, logs: Paths, folder: str) -> DataFrame:
    """Write the full benchmark report for a log table, and return outcome counts and timing statistics per method.

    Writes ``summary.json`` under ``folder``, along with ``records``, ``methods``,
    ``dataset_means``, ``distribution`` and ``failure_excerpts`` as JSON Lines.
    """
    filesystem.check_job_paths(spark, logs, folder)
    records = export_run_records(spark, logs, f"{folder}/records")
    timing_df = statistics.summarize_times(records)
    method_stats_df = materialize(
        statistics.count_outcomes(records, ["method"]).join(timing_df, "method", "left")
    )
    run_formats.write_summary(
        method_stats_df.filter("successful > 0"), f"{folder}/summary.json"
    )
    excerpts_df = failure_excerpts(read_table(spark, logs, "run_logs"))
    tables = {
        "methods": method_stats_df.orderBy("method"),
        "dataset_means": comparisons.build_dataset_matrix(records).orderBy("slot"),
        "distribution": statistics.compute_box_plot_stats(records).orderBy("method"),
        "failure_excerpts": excerpts_df.sortWithinPartitions("run_id", "line_no"),
    }
    for name, df in tables.items():
        run_formats.write_records(df, f"{folder}/{name}")
    return method_stats_df


def _read_timing_records(spark: SparkSession, source: Paths) -> DataFrame:
    """Read the columns needed for timing statistics from JSON result files, and log the number of rejected files."""
    parsed_df = run_formats.parse_run_files(run_formats.read_run_files(spark, source))
    files = save(
        parsed_df.select("file_id", "records"), counting=col("records").isNull()
    )
    level = logging.WARNING if files.count else logging.INFO
    logger.log(
        level,
        "%d of %d result files were rejected as no JSON array of objects",
        files.count,
        files.total,
    )
    return run_formats.get_accepted_records(files.rows).select(*_TIMING_COLUMNS)
