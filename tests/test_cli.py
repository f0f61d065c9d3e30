"""Tests for the command-line interface."""

import argparse
import inspect
import json
import re

import pytest

from kithmark import cli
from kithmark.sources.tables import table_path
from tests.support.comparing import assert_same_rows
from tests.support.tables import read_part_files, write_text


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)


def get_subcommand_parsers() -> dict[str, argparse.ArgumentParser]:
    return cli.build_parser()._subparsers._group_actions[0].choices


@pytest.mark.parametrize("name", get_subcommand_parsers())
def test_subcommand_arguments_match_job_signature(name):
    subparser = get_subcommand_parsers()[name]
    arguments = {
        action.dest: None for action in subparser._actions if action.dest != "help"
    }
    inspect.signature(subparser.get_default("job")).bind(None, **arguments)
    assert name in subparser.format_help()


def test_job_prints_execution_time(capsys, tmp_path):
    source = write_text(tmp_path / "text.txt", "b a b\n")
    assert (
        cli.main(["word-count", source, str(tmp_path / "out"), "--style", "tabs"]) == 0
    )
    assert re.fullmatch(r"EXECUTION_TIME: \d+\.\d+\n", capsys.readouterr().out)
    assert read_part_files(tmp_path / "out") == "a\t1\nb\t2\n"


def test_report_parses_user_ids_from_strings(tmp_path):
    source = write_text(tmp_path / "graph.txt", "1\t2,3\n")
    assert (
        cli.main(["report", source, str(tmp_path / "report.txt"), "--users", "3", "1"])
        == 0
    )
    assert (
        tmp_path / "report.txt"
    ).read_text() == "User 3: 2\nUser 1: No recommendations found\n"


@pytest.mark.parametrize(
    "arguments", [[], ["word-count", "in"], ["recommend", "in", "out", "-k", "0"]]
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2


def test_conf_options_are_passed_to_session(spark, monkeypatch, tmp_path):
    captured_conf = {}
    monkeypatch.setattr(
        cli,
        "build_session",
        lambda name, settings: captured_conf.update(settings) or spark,
    )
    cli.main(
        [
            "--conf",
            "spark.checkpoint.dir=/shared/a=b",
            "recommend",
            str(tmp_path / "in"),
            str(tmp_path / "out"),
        ]
    )
    assert captured_conf == {"spark.checkpoint.dir": "/shared/a=b"}


def test_missing_input_returns_error(capsys, tmp_path):
    assert (
        cli.main(["recommend", str(tmp_path / "missing"), str(tmp_path / "out")]) == 1
    )
    captured = capsys.readouterr()
    assert "input not found" in captured.err and not captured.out


def test_streaming_job_populates_exportable_store(spark, tmp_path):
    write_text(tmp_path / "feed" / "text.txt", "b a b\n")
    assert (
        cli.main(
            ["stream-word-counts", str(tmp_path / "feed"), str(tmp_path / "store")]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "export-store",
                str(tmp_path / "store"),
                str(tmp_path / "out"),
                "--kind",
                "word-counts",
            ]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), [("a", 1), ("b", 2)])


def test_summary_from_records_matches_summary_from_logs(caplog, tmp_path, odd_dir):
    logs = table_path(odd_dir, "run_logs")
    records = str(tmp_path / "records")
    summary = tmp_path / "summary.json"
    assert cli.main(["benchmark-report", logs, str(tmp_path / "report")]) == 0
    assert cli.main(["run-records", logs, records]) == 0
    assert cli.main(["run-summary", str(summary), "--records", records]) == 0
    expected = json.loads((tmp_path / "report" / "summary.json").read_text())
    assert expected and json.loads(summary.read_text()) == {
        name: pytest.approx(row) for name, row in expected.items()
    }
    assert cli.main(["run-summary", records, str(summary)]) == 0
    assert "1 of 1 result files were rejected" in caplog.text


def test_compare_results_writes_dataset_means_and_box_plot_stats(tmp_path):
    times = [
        ("b", "spark", 1),
        ("b", "spark", 3),
        ("a", "linux", 5),
        (None, "spark", 2),
        ("c", None, 9),
    ]
    records = [
        dict(dataset=d, method=m, execution_time_seconds=seconds, success=True)
        for d, m, seconds in times
    ]
    source = write_text(tmp_path / "a.json", json.dumps(records))
    assert cli.main(["compare-results", source, str(tmp_path / "out")]) == 0
    means, stats = (
        read_part_files(tmp_path / "out" / name).splitlines()
        for name in ("dataset_means", "distribution")
    )
    assert [list(json.loads(line).values()) for line in means] == [
        ["a", 1, 0, 0, 5],
        ["b", 2, 0, 2, 0],
    ]
    assert list(json.loads(stats[1]).values()) == ["spark", 3, 1.5, 2, 2.5, 1, 3, 0]


def test_output_inside_input_returns_error(capsys, tmp_path):
    nested_path = write_text(tmp_path / "in" / "a.json", "[]")
    assert cli.main(["run-summary", str(tmp_path / "in"), nested_path]) == 1
    assert (
        "lies inside" in capsys.readouterr().err
        and (tmp_path / "in" / "a.json").read_text() == "[]"
    )


def test_merged_report_supports_string_ids(tmp_path):
    scored = write_text(tmp_path / "scored.txt", "ann\tbo:1\n")
    graph = write_text(tmp_path / "graph.txt", "cy\tann\n")
    options = [
        "--scored",
        scored,
        "--adjacency",
        graph,
        "--users",
        "ann",
        "--id-type",
        "string",
    ]
    assert cli.main(["report-merged", str(tmp_path / "out"), *options]) == 0
    assert (tmp_path / "out" / "report.txt").read_text() == "User ann: bo\n"


def test_query_command_writes_parquet(spark, tmp_path, odd_dir):
    assert cli.main(["query", "run_tally", odd_dir, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).first().total == 305
