"""CLI entry point for `python -m matchform` and `spark-submit`."""

import sys

from matchform.cli import main

if __name__ == "__main__":
    sys.exit(main())
