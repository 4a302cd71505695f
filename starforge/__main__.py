"""CLI entry point for ``python -m starforge`` and ``spark-submit``."""

from starforge.cli import main

if __name__ == "__main__":
    main()
