"""Tests for run statistics and run report output files. Logs and malformed JSON are synthetic."""

import json
import logging
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from kithmark.jobs import run_reports
from kithmark.operators.runs import bootstrap, campaigns, comparisons, statistics
from kithmark.queries import runs as queries
from kithmark.queries import runs_sql
from kithmark.sources import run_formats
from kithmark.sources.tables import load_table, table_path
from tests.support.comparing import assert_matches_sql, assert_same_rows
from tests.support.tables import read_part_files, read_rows, write_text

EXECUTION_TIMES = {
    ("d1", "m1"): [1, 2, 3],
    ("d2", "m1"): [4, 5, 45],
    ("d1", "m2"): [2, 2, None],
    ("d3", "m1"): [None],
}
RECORDS = [
    dict(
        dataset=dataset,
        method=method,
        iteration=n,
        execution_time_seconds=float(time or 0),
        success=bool(time),
    )
    for (dataset, method), times in EXECUTION_TIMES.items()
    for n, time in enumerate(times, start=1)
]


def read_json_lines(directory: Path) -> list[dict]:
    return [json.loads(line) for line in read_part_files(directory).splitlines()]


def read_times_by_group(data_dir: str, *key_indices: int) -> dict[tuple, list[float]]:
    groups = defaultdict(list)
    for row in read_rows(data_dir, "run_records"):
        if row[6] and row[5] is not None and np.isfinite(row[5]):
            groups[tuple(row[index] for index in key_indices)].append(row[5])
    return groups


def test_statistics_of_known_runs(spark):
    runs = spark.createDataFrame(RECORDS)
    assert_same_rows(statistics.count_outcomes(runs), [(10, 8, 2)])
    assert_same_rows(
        statistics.compute_box_plot_stats(runs),
        [("m1", 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1), ("m2", 2, *[2.0] * 5, 0)],
    )
    assert_same_rows(
        comparisons.build_dataset_matrix(runs, ["m1", "m2"]),
        [("d1", 1, 2.0, 2.0), ("d2", 2, 18.0, 0.0)],
    )
    assert_same_rows(
        comparisons.compute_speedups(runs), [("m1", "m2", 0.2), ("m2", "m1", 5.0)]
    )


def test_summary_is_single_json_object_with_population_stddev(spark, tmp_path):
    write_text(tmp_path / "in" / "a.json", json.dumps(RECORDS[::-1], indent=2))
    write_text(tmp_path / "in" / "cut.json", json.dumps(RECORDS)[:-5])
    output_path = write_text(tmp_path / "summary.json", "an earlier summary" * 50)
    run_reports.export_run_summary(spark, str(tmp_path / "in"), output_path)
    summary = json.loads(Path(output_path).read_text())
    assert list(summary) == ["m1", "m2"]
    assert summary["m1"] == pytest.approx(
        {"mean": 10, "median": 3.5, "std": 15.705625, "min": 1, "max": 45}
    )
    assert summary["m2"] == {"mean": 2, "median": 2, "std": 0, "min": 2, "max": 2}


def test_malformed_and_empty_files_are_quarantined(spark, tmp_path):
    bodies = {
        "good one.json": json.dumps(RECORDS),
        "empty.json": "",
        "nan.json": '[{"execution_time_seconds": NaN}]',
    }
    for name, body in bodies.items():
        write_text(tmp_path / "in" / name, body)
    records = run_reports.ingest_run_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_same_rows(
        records.drop("file_id"),
        [(n, *record.values()) for n, record in enumerate(RECORDS, start=1)],
    )
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine.parquet")).select(
        "file_name", "body"
    )
    assert_same_rows(
        rejected,
        [
            (f"file:{tmp_path}/in/{name}", bodies[name])
            for name in ("empty.json", "nan.json")
        ],
    )


def test_records_round_trip_and_outcome_counts_are_logged(
    spark, caplog, tmp_path, odd_dir
):
    with caplog.at_level(logging.INFO, "kithmark"):
        for _ in range(2):
            records = run_reports.export_run_records(
                spark, table_path(odd_dir, "run_logs"), str(tmp_path / "out")
            )
    assert_same_rows(
        run_formats.read_records(spark, str(tmp_path / "out")), records.collect()
    )
    assert sorted(
        row.execution_time_seconds for row in records.collect() if row.success
    ) == [-5, 0.25, 1.5, 2, 6, 15]
    assert "total runs: 16, successful: 6, failed: 10" in caplog.text


def test_benchmark_report_writes_all_outputs(spark, tmp_path, odd_dir):
    run_reports.export_benchmark_report(
        spark, table_path(odd_dir, "run_logs"), str(tmp_path)
    )
    assert len(read_json_lines(tmp_path / "records")) == 16
    assert list(json.loads((tmp_path / "summary.json").read_text())) == [
        "Spark",
        "linux",
        "spark",
    ]
    assert [row["method"] for row in read_json_lines(tmp_path / "methods")] == [
        "Spark",
        "legacy",
        "linux",
        "spark",
    ]
    means = [list(row.values()) for row in read_json_lines(tmp_path / "dataset_means")]
    assert means == [["d0", 1, 0, 3.75, 2], ["d1", 2, 0, 0, -5]]
    assert [row["outliers"] for row in read_json_lines(tmp_path / "distribution")] == [
        0,
        0,
        0,
    ]
    excerpts = read_json_lines(tmp_path / "failure_excerpts")
    assert [row["line_no"] for row in excerpts if row["run_id"] == 9] == [*range(1, 11)]


def test_slowdown_lookback_crosses_block_boundaries(spark, as_on_a_cluster, odd_dir):
    result = campaigns.detect_slowdowns(
        load_table(spark, odd_dir, "run_records"), block=11
    )
    assert result.count() > 0
    assert_matches_sql(result, runs_sql.SLOWDOWNS, odd_dir)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_percentiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = read_times_by_group(data_dir, 3)
    rows = queries.approx_run_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(groups)
    for method, pct, n_runs, seconds in rows:
        times = sorted(groups[method,])
        rank_errors = [
            abs(rank - n_runs * pct / 100)
            for rank, time in enumerate(times, start=1)
            if time == seconds
        ]
        assert n_runs == len(times) and min(rank_errors) <= n_runs / 10_000 + 1


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_confidence_intervals_match_numpy_bootstrap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = read_times_by_group(data_dir, 2, 3)
    rows = queries.run_time_confidence(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for dataset, method, n_runs, mean, low, high in rows:
        times = np.array(groups[dataset, method])
        assert n_runs == len(times) and mean == pytest.approx(times.mean())
        assert times.min() <= low <= high <= times.max()
        if n_runs >= 30:
            means = (
                np.random.default_rng(0).choice(times, (50_000, n_runs)).mean(axis=1)
            )
            assert [low, high] == pytest.approx(
                np.quantile(means, [0.025, 0.975]), abs=0.3 * times.std() / n_runs**0.5
            )


def test_large_group_confidence_interval_matches_normal_approximation(spark):
    columns = [
        "'m' AS method",
        "true AS success",
        "double(id % 1000) AS execution_time_seconds",
    ]
    runs = spark.range(200_000).selectExpr(*columns)
    row = bootstrap.mean_intervals(runs, by=["method"]).first()
    standard_error = np.arange(1000).std() / 200_000**0.5
    expected = [499.5 - 1.96 * standard_error, 499.5 + 1.96 * standard_error]
    assert [row.low_seconds, row.high_seconds] == pytest.approx(
        expected, abs=standard_error / 10
    )
