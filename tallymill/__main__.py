"""CLI entry point. This file can also be passed to ``spark-submit``."""

import sys

from tallymill.cli import main

sys.exit(main())
