"""CLI entry point for ``python -m almanac`` and ``spark-submit``."""

from almanac.cli import main

if __name__ == "__main__":
    main()
