"""Entry point for ``python -m mealmill`` and ``spark-submit``."""

import sys

from mealmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
