"""CLI entry point for ``python -m subtide`` and ``spark-submit``."""

import sys

from subtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
