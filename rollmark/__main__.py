"""Entry point for `python -m rollmark` and spark-submit."""

import sys

from rollmark.cli import main

sys.exit(main())
