"""CLI entry point for `python -m fieldhouse` and spark-submit."""

import sys

from fieldhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
