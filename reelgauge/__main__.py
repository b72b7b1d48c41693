"""Entry point for ``python -m reelgauge`` and ``spark-submit``."""

import sys

from reelgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
