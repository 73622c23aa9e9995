"""Entry point for ``python -m plimsoll`` and ``spark-submit``."""

import sys

from plimsoll.cli import main

if __name__ == "__main__":
    sys.exit(main())
