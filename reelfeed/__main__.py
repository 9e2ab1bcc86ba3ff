"""Entry point for ``python -m reelfeed`` and ``spark-submit``."""

import sys

from reelfeed.cli import main

sys.exit(main())
