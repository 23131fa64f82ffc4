"""Entry point for `python -m epitally` and `spark-submit`."""

import sys

from epitally.cli import main

sys.exit(main())
