"""CLI entry point: run ``python -m tonegauge`` or pass this file to ``spark-submit``."""

import sys

from tonegauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
