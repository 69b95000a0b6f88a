"""Entry point for `python -m cinelake` and for spark-submit."""

import sys

from cinelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
