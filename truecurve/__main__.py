"""Entry point for ``python -m truecurve`` and spark-submit."""

import sys

from truecurve.cli import main

sys.exit(main())
