"""Entry point for ``python -m gridprep``; also usable as a ``spark-submit`` script."""

import sys

from gridprep.cli import main

if __name__ == "__main__":
    sys.exit(main())
