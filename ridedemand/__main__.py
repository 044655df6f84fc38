"""CLI entry point for ``python -m ridedemand`` and spark-submit."""

import sys

from ridedemand.cli import main

if __name__ == "__main__":
    sys.exit(main())
