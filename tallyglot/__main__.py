"""CLI entry point for ``python -m tallyglot`` and ``spark-submit``."""

from tallyglot.cli import main

if __name__ == "__main__":
    main()
