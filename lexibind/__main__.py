"""CLI entry point for ``python -m lexibind`` and ``spark-submit lexibind/__main__.py``."""

from lexibind.cli import main

if __name__ == "__main__":
    main()
