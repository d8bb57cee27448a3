"""Entry point: run `python -m forecourt`, or pass this file to spark-submit."""

import sys

from forecourt.cli import main

if __name__ == "__main__":
    sys.exit(main())
