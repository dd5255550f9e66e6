"""Entry point for ``python -m wattledger``."""

import sys

from wattledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
