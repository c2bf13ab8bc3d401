"""CLI entry point for the corpus jobs: `python -m tillworks.llm <job> <data folder> [options]`."""

import sys

from tillworks.cli import main
from tillworks.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
