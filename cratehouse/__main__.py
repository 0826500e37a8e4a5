"""CLI entry point for ``python -m cratehouse`` and ``spark-submit``."""

from cratehouse.cli import main

if __name__ == "__main__":
    main()
