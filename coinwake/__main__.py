"""CLI entry point for ``python -m coinwake`` and ``spark-submit``."""

from coinwake.cli import main

if __name__ == "__main__":
    main()
