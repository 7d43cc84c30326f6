"""CLI entry point for `python -m voltwarden` and spark-submit."""

import sys

from voltwarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
