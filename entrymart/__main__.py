"""Entry point for ``python -m entrymart`` and ``spark-submit``."""

import sys

from entrymart.cli import main

if __name__ == "__main__":
    sys.exit(main())
