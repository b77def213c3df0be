"""CLI entry point for `python -m tillmark` and `spark-submit`."""

import sys

from tillmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
