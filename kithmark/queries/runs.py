"""Queries for benchmark run records, statistics and models."""

from pyspark.sql import DataFrame, SparkSession

from kithmark.jobs import run_reports, training, upkeep
from kithmark.models import run_time
from kithmark.operators.runs import bootstrap, campaigns, comparisons, logs, statistics
from kithmark.plans.scratch import new_scratch_path
from kithmark.sources.tables import load_table, table_path


def run_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON record per logged run."""
    return run_reports.export_run_records(
        spark, table_path(data_dir, "run_logs"), new_scratch_path(spark)
    )


def run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-method timing statistics from JSON result files and export them as one JSON object."""
    summary = run_reports.export_run_summary(
        spark, table_path(data_dir, "run_files"), new_scratch_path(spark)
    )
    return summary.drop("new_runs", "earlier_runs")


def saved_records_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-method timing statistics over records saved from new logs and earlier result files."""
    logs_path = table_path(data_dir, "run_logs")
    results_path = table_path(data_dir, "run_files")
    return run_reports.summarize_new_runs(
        spark, logs_path, results_path, new_scratch_path(spark)
    )


def result_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean run time by dataset and method from JSON result files, with per-method box plot statistics."""
    return run_reports.compare_results(
        spark, table_path(data_dir, "run_files"), new_scratch_path(spark)
    )


def benchmark_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all benchmark results from the raw logs and return per-method run counts and timing statistics."""
    return run_reports.export_benchmark_report(
        spark, table_path(data_dir, "run_logs"), new_scratch_path(spark)
    )


def run_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid JSON result files as typed records."""
    return run_reports.ingest_run_files(
        spark, table_path(data_dir, "run_files"), new_scratch_path(spark)
    )


def run_record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert run records, keeping the latest attempt for each planned run."""
    return upkeep.upsert_runs(
        spark, table_path(data_dir, "run_records"), new_scratch_path(spark)
    )


def failure_excerpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten output lines of each failed run."""
    return logs.failure_excerpts(load_table(spark, data_dir, "run_logs"))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed runs by method and cause."""
    return logs.summarize_failure_causes(load_table(spark, data_dir, "run_logs"))


def run_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, successful and failed runs."""
    return statistics.count_outcomes(_load_runs(spark, data_dir))


def method_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean time of successful runs per method."""
    return statistics.compute_mean_times(_load_runs(spark, data_dir))


def method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, standard deviation, min and max of stored run times per method."""
    return statistics.summarize_times(_load_runs(spark, data_dir))


def run_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per method."""
    return statistics.compute_box_plot_stats(_load_runs(spark, data_dir))


def run_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that are unusually slow or fast for their dataset and method."""
    return statistics.find_outliers(_load_runs(spark, data_dir))


def approx_run_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate run time quartiles and tail percentiles per method using a sketch."""
    return statistics.compute_approx_percentiles(_load_runs(spark, data_dir))


def run_time_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the mean run time of each dataset and method."""
    return bootstrap.mean_intervals(_load_runs(spark, data_dir))


def dataset_method_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean run times to one row per dataset, with a column for each of the three methods."""
    return comparisons.build_dataset_matrix(_load_runs(spark, data_dir))


def method_speedups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise speedups between methods."""
    return comparisons.compute_speedups(_load_runs(spark, data_dir))


def fastest_method_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest method for each dataset and its speedup over the runner-up."""
    return comparisons.find_fastest_methods(_load_runs(spark, data_dir))


def size_class_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare run time and throughput across methods on small, medium and large inputs."""
    return comparisons.compare_by_size_class(
        _load_runs(spark, data_dir), load_table(spark, data_dir, "dataset_catalog")
    )


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned runs with no successful attempt."""
    return campaigns.find_missing_runs(_load_runs(spark, data_dir))


def run_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs much slower than the mean of the previous ten runs for the same dataset and method."""
    return campaigns.detect_slowdowns(_load_runs(spark, data_dir))


def warm_up_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the run time of each method's first iteration on a dataset with its later iterations."""
    return campaigns.compute_warm_up_effect(_load_runs(spark, data_dir))


def run_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a run time model of startup overhead and seconds per MiB for each method."""
    runs_path = table_path(data_dir, "run_records")
    catalog_path = table_path(data_dir, "dataset_catalog")
    return training.train_time_model(
        spark, runs_path, catalog_path, new_scratch_path(spark)
    )


def method_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each method's break-even input size against the method with the lowest startup overhead."""
    return run_time.break_even(run_time_model(spark, data_dir))


def campaign_time_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time needed to complete the missing runs of each unfinished campaign."""
    catalog = load_table(spark, data_dir, "dataset_catalog")
    return run_time.time_remaining(
        run_time_model(spark, data_dir), missing_runs(spark, data_dir), catalog
    )


def run_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the failure model and return each run with its predicted failure probability."""
    runs_path = table_path(data_dir, "run_records")
    catalog_path = table_path(data_dir, "dataset_catalog")
    return training.train_failure_model(
        spark, runs_path, catalog_path, new_scratch_path(spark)
    )


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "run_records")
