"""CLI entry point for ``python -m lendkit`` and ``spark-submit``."""

from lendkit.cli import main

if __name__ == "__main__":
    main()
