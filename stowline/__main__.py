"""Entry point for ``python -m stowline`` and ``spark-submit``."""

import sys

from stowline.cli import main

sys.exit(main())
