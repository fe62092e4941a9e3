"""CLI entry point for ``python -m cohortlab`` and ``spark-submit``."""

import sys

from cohortlab.cli import main

if __name__ == "__main__":
    sys.exit(main())
