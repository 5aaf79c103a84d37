"""CLI entry point: `python -m leafleague JOB --data FOLDER ...`"""

import sys

from leafleague.cli import main

sys.exit(main())
