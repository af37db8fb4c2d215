"""CLI entry point for `python -m pageweave` and spark-submit."""

import sys

from pageweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
