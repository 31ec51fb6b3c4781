"""CLI entry point for ``python -m sigmatide`` and ``spark-submit``."""

from sigmatide.cli import main

if __name__ == "__main__":
    main()
