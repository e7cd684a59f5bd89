"""Run with `python -m bookgauge`, or pass this file to spark-submit."""

import sys

from bookgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
