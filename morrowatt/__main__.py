"""Entry point for ``python -m morrowatt`` and ``spark-submit``."""

import sys

from morrowatt.cli import main

if __name__ == "__main__":
    sys.exit(main())
