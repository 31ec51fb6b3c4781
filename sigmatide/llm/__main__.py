"""Command-line entry point for the corpus jobs: ``python -m sigmatide.llm JOB DATA_DIR [options]``."""

from sigmatide.cli import main
from sigmatide.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
