"""CLI entry point for ``python -m wakeline``, also usable as the ``spark-submit`` application file."""

import sys

from wakeline.cli import main

if __name__ == "__main__":
    sys.exit(main())
