"""CLI entry point for ``python -m slotcast`` and ``spark-submit``."""

import sys

from slotcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
