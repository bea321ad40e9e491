"""Entry point for ``python -m siteroster`` and ``spark-submit``."""

import sys

from siteroster.cli import main

sys.exit(main())
