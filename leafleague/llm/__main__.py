"""The command line of the corpus jobs: `python -m leafleague.llm JOB --data FOLDER`."""

import sys

from leafleague import cli, llm

sys.exit(cli.main(jobs={name: getattr(llm, name) for name in llm.__all__}))
