"""CLI entry point for ``python -m cartwright`` and ``spark-submit``."""

from cartwright.cli import main

if __name__ == "__main__":
    main()
