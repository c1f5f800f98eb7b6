"""Entry point for ``python -m pairmill`` and ``spark-submit``."""

import sys

from pairmill.cli import main

sys.exit(main())
