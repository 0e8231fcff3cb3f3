"""CLI entry point for `python -m dormer` and spark-submit."""

import sys

from dormer.cli import main

if __name__ == "__main__":
    sys.exit(main())
