"""Entry point for ``python -m duebook`` and ``spark-submit``."""

import sys

from duebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
