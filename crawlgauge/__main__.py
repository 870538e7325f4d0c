"""Run with ``python -m crawlgauge``, or pass this file to spark-submit."""

import sys

from crawlgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
