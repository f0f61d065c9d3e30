"""CLI entry point: ``python -m kithmark`` or ``spark-submit kithmark/__main__.py``."""

import sys

from kithmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
