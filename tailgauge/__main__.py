"""Entry point for ``python -m tailgauge`` and ``spark-submit``."""

import sys

from tailgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
