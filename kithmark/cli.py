"""Command-line interface with one subcommand per batch job, store operation and streaming job."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import kithmark
from kithmark.functions.ids import DEFAULT_SHARDS
from kithmark.functions.runs import TIME_MARKER
from kithmark.functions.text import TOKENIZERS
from kithmark.jobs import (
    graph_tables,
    pair_files,
    recommendations,
    run_reports,
    training,
    upkeep,
    word_counts,
)
from kithmark.jobs.staged import run_staged
from kithmark.operators.graph.ranking import DEFAULT_LENGTH
from kithmark.operators.graph.reports import REPORT_USERS
from kithmark.queries import friend_lists, graph_files, network, runs, streams, words
from kithmark.queries import recommendations as recommendation_queries
from kithmark.session import build_session
from kithmark.sources import filesystem
from kithmark.sources.graph_formats import ID_TYPES
from kithmark.sources.outputs import write_table
from kithmark.streaming import graph as graph_streams
from kithmark.streaming import runs as run_streams
from kithmark.streaming import words as word_streams
from kithmark.streaming.feeds import Pace

Query = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    return run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Parse the arguments and run the selected ``job``. Print the elapsed time on success."""
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kithmark").setLevel(logging.INFO)
    spark = build_session(
        f"kithmark {options.pop('command')}", dict(options.pop("conf") or ())
    )
    start_time = time.perf_counter()
    try:
        job(spark, **options)
    except (OSError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print(f"{TIME_MARKER} {time.perf_counter() - start_time:.3f}")
    return 0


def named_queries() -> dict[str, Query]:
    """Return the public functions of :mod:`kithmark.queries`, keyed by name."""
    modules = (
        graph_files,
        friend_lists,
        recommendation_queries,
        network,
        words,
        runs,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("must have the form NAME=VALUE")
    return name, value


# Argument definitions, each named after the job parameter it is passed to.
_ARGUMENTS = {
    "source": dict(nargs="+", help="input files, folders or patterns"),
    "output": dict(help="where to write the result"),
    "folder": dict(help="the folder of the results"),
    "store": dict(help="the folder of the store"),
    "feed": dict(help="the folder in which new files arrive"),
    "logs": dict(nargs="+", help="Parquet tables of run logs"),
    "lists": dict(help="a Parquet table of friend lists"),
    "updates": dict(help="a Parquet table of friend list updates"),
    "runs": dict(help="a Parquet table of run records"),
    "catalog": dict(help="a Parquet table of dataset sizes"),
    "--results": dict(
        nargs="+", help="JSON result files that each hold an array of records"
    ),
    "--records": dict(nargs="+", default=(), help="JSON Lines records"),
    "data_dir": dict(help="a folder of Parquet tables"),
    "-k": dict(
        type=_positive,
        default=DEFAULT_LENGTH,
        help="recommendations per user (default: %(default)s)",
    ),
    "--shards": dict(
        type=_positive, default=DEFAULT_SHARDS, help="(default: %(default)s)"
    ),
    "--users": dict(
        nargs="+", default=REPORT_USERS, help="the users to report, in order"
    ),
    "--id-type": dict(choices=ID_TYPES, default="bigint"),
    "--style": dict(choices=word_counts.OUTPUT_STYLES, default="tuples"),
    "--tokenizer": dict(choices=TOKENIZERS, default="unicode"),
    "--resume": dict(
        action="store_true", help="reuse the stages that an earlier run finished"
    ),
    "--adjacency": dict(nargs="+", help="adjacency files"),
    "--pair-counts": dict(nargs="+", help="pair-count files"),
    "--scored": dict(nargs="+", help="scored files"),
    "--kind": dict(choices=upkeep.STORES, help="what the store holds"),
    "--initial": dict(
        help="a Parquet table of friend lists that a new store starts from"
    ),
    "--interval-seconds": dict(
        type=float, help="keep running and look for new files this often"
    ),
    "--files-per-batch": dict(
        type=_positive, help="the most files to take into one batch"
    ),
}


def add_commands(parser: argparse.ArgumentParser) -> argparse.Action:
    """Add the options required by :func:`run_command` to a parser and return its subparsers action."""
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    return parser.add_subparsers(dest="command", required=True, metavar="command")


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand registers its handler as the default value of ``job``."""
    parser = argparse.ArgumentParser(prog="kithmark", description=kithmark.__doc__)
    subparsers = add_commands(parser)

    def add(
        name: str, job: Callable, arguments: str, required: str = ""
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for argument in arguments.split():
            overrides = {"nargs": "*"} if argument.endswith("?") else {}
            subparser.add_argument(
                argument.rstrip("?"), **_ARGUMENTS[argument.rstrip("?")] | overrides
            )
        for option in required.split():
            subparser.add_argument(option, required=True, **_ARGUMENTS[option])
        subparser.set_defaults(job=job)
        return subparser

    add("recommend", recommendations.recommend_friends, "source output -k --id-type")
    add("report", recommendations.report_friends, "source output --users -k --id-type")
    add(
        "recommend-staged",
        run_staged,
        "source folder --resume --shards -k --users --id-type",
    )
    add(
        "merge-scored",
        recommendations.merge_scored_files,
        "output -k --id-type",
        "--scored --adjacency",
    )
    add(
        "report-merged",
        recommendations.report_merged_files,
        "folder --users -k --id-type",
        "--scored --adjacency",
    )
    add(
        "merge-partial",
        pair_files.merge_partial_results,
        "folder -k --id-type",
        "--pair-counts --scored",
    )
    add("pair-evidence", pair_files.export_pair_evidence, "source output --id-type")
    add(
        "pair-shards", pair_files.export_pair_shards, "source output --shards --id-type"
    )
    add("candidate-lists", pair_files.export_candidate_lists, "source output --id-type")
    add(
        "audit-candidates",
        graph_tables.audit_candidates,
        "lists output --id-type",
        "--scored",
    )
    add(
        "friendship-history",
        graph_tables.export_friendship_history,
        "lists updates output",
    )
    add("ingest-adjacency", graph_tables.ingest_adjacency, "source output")
    add("validate", _validate, "output --adjacency --pair-counts --scored")
    add("repair", graph_tables.export_repaired_lists, "lists output")
    add("word-count", word_counts.count_words, "source output --style")
    add(
        "dataset-word-count",
        word_counts.count_words_by_dataset,
        "source output --tokenizer",
    )
    add("run-records", run_reports.export_run_records, "logs output")
    add("run-summary", run_reports.export_run_summary, "source? output --records")
    add(
        "summarize-new-runs", run_reports.summarize_new_runs, "logs folder", "--results"
    )
    add("compare-results", run_reports.compare_results, "source folder")
    add("ingest-run-files", run_reports.ingest_run_files, "source output")
    add("benchmark-report", run_reports.export_benchmark_report, "logs folder")
    add("train-links", training.train_link_model, "lists updates folder")
    add("score-links", training.score_links, "lists folder output")
    add("train-failures", training.train_failure_model, "runs catalog folder")
    add("train-times", training.train_time_model, "runs catalog output")

    add("load-corpus", upkeep.load_corpus, "source store")
    add("merge-word-totals", upkeep.merge_word_totals, "source store")
    add("upsert-pair-counts", upkeep.upsert_pair_counts, "source store")
    add("merge-friend-lists", upkeep.merge_friend_lists, "updates store --initial")
    add(
        "refresh-recommendations",
        upkeep.refresh_recommendations,
        "updates store --initial -k",
    )
    add("upsert-runs", upkeep.upsert_runs, "runs store")
    add("export-store", upkeep.export_store, "store output", required="--kind")

    stream_args = "feed store --interval-seconds --files-per-batch"
    add(
        "stream-word-counts",
        _as_blocking_job(word_streams.stream_word_counts),
        stream_args,
    )
    add(
        "stream-friend-lists",
        _as_blocking_job(graph_streams.stream_friend_lists),
        stream_args,
    )
    add(
        "stream-mutual-counts",
        _as_blocking_job(graph_streams.stream_mutual_counts),
        stream_args,
    )
    add(
        "stream-recommendations",
        _as_blocking_job(graph_streams.stream_recommendations),
        f"{stream_args} -k",
        "--initial",
    )
    add(
        "stream-campaign-progress",
        _as_blocking_job(run_streams.stream_campaign_progress),
        stream_args,
    )
    add(
        "stream-daily-statistics",
        _as_blocking_job(run_streams.stream_daily_statistics),
        stream_args,
    )
    add(
        "stream-failure-alerts",
        _as_blocking_job(run_streams.stream_failure_alerts),
        stream_args,
    )

    query_parser = add("query", _write_query, "")
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of: %(choices)s"
    )
    for argument in ("data_dir", "output"):
        query_parser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _as_blocking_job(start_stream: Callable) -> Callable:
    def job(
        spark: SparkSession,
        interval_seconds: float | None,
        files_per_batch: int | None,
        **options,
    ) -> None:
        start_stream(
            spark, pace=Pace(interval_seconds, files_per_batch), **options
        ).awaitTermination()

    job.__doc__ = start_stream.__doc__
    return job


def _validate(spark: SparkSession, output: str, **files: list[str] | None) -> None:
    """Validate graph text files, write the invalid lines and print line counts by status."""
    sources = {line_format: paths for line_format, paths in files.items() if paths}
    graph_tables.validate_lines(spark, sources, output).orderBy(
        "source_table", "status"
    ).show(100, truncate=False)


def _write_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a named query on a directory of tables and write the result as Parquet."""
    filesystem.check_job_paths(spark, f"{data_dir}/*.parquet", output)
    write_table(named_queries()[name](spark, data_dir), output)
