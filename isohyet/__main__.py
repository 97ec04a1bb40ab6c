"""Entry point for ``python -m isohyet``."""

import sys

from isohyet.cli import main

sys.exit(main())
