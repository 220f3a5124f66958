"""Entry point for ``python -m marketloom``."""

import sys

from marketloom.cli import main

sys.exit(main())
