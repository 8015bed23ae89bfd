"""CLI entry point for ``python -m feedwarden`` and ``spark-submit``."""

from feedwarden.cli import main

if __name__ == "__main__":
    main()
