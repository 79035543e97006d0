"""``python -m examlake``: see :mod:`examlake.cli`."""

import sys

from .cli import main

sys.exit(main())
