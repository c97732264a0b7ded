"""Entry point for `python -m wardbeat` and `spark-submit`."""

import sys

from wardbeat.cli import main

if __name__ == "__main__":
    sys.exit(main())
