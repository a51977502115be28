"""CLI entry point for ``python -m linekeeper`` and spark-submit."""

from linekeeper.cli import main

if __name__ == "__main__":
    main()
