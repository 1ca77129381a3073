"""CLI entry point for ``python -m digitlens`` and ``spark-submit``."""

import sys

from digitlens.cli import main

sys.exit(main())
