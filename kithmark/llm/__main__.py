"""Command-line entry point for the corpus jobs: ``python -m kithmark.llm``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from kithmark import cli
from kithmark.llm import jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job with the given paths and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="kithmark.llm",
        description="Prepare a corpus for training language models.",
    )
    subparsers = cli.add_commands(parser)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            summary = inspect.getdoc(job).replace("``", "")
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=summary, description=summary
            )
            for param_name in list(inspect.signature(job).parameters)[1:]:
                subparser.add_argument(param_name)
            subparser.set_defaults(job=job)
    return cli.run_command(parser, argv)


if __name__ == "__main__":
    sys.exit(main())
