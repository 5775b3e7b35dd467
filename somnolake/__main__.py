"""CLI entry point for `python -m somnolake`."""

import sys

from somnolake.cli import main

if __name__ == "__main__":
    sys.exit(main())
