"""Entry point for ``python -m ledgerlift`` and for ``spark-submit``."""

import sys

from ledgerlift.cli import main

sys.exit(main())
