"""Entry point for ``python -m offerscope`` and ``spark-submit``."""

import sys

from offerscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
