"""Entry point for ``python -m cytotally`` and ``spark-submit``."""

import sys

from cytotally.cli import main

if __name__ == "__main__":
    sys.exit(main())
