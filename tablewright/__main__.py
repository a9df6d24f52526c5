"""Entry point for ``python -m tablewright JOB ...``."""

import sys

from tablewright.cli import main

sys.exit(main())
