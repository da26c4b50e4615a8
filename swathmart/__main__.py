"""Entry point for `python -m swathmart` and `spark-submit`."""

import sys

from swathmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
