"""CLI entry point for ``python -m changeloom`` and ``spark-submit``."""

import sys

from changeloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
