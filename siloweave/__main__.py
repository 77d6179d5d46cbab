"""CLI entry point for ``python -m siloweave`` and ``spark-submit``."""

import sys

from siloweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
