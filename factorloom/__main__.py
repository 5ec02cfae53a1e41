"""Entry point for ``python -m factorloom`` and ``spark-submit``."""

import sys

from factorloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
