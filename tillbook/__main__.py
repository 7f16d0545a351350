"""Entry point for ``python -m tillbook`` and ``spark-submit``."""

import sys

from tillbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
