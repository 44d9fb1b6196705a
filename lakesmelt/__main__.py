"""Entry point for `python -m lakesmelt`. This file can also be passed to `spark-submit`."""

import sys

from lakesmelt.cli import main

if __name__ == "__main__":
    sys.exit(main())
