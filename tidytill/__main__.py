"""Entry point for `python -m tidytill` and for spark-submit."""

import sys

from tidytill.cli import main

if __name__ == "__main__":
    sys.exit(main())
