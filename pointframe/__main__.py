"""CLI entry point for ``python -m pointframe`` and ``spark-submit``."""

from pointframe.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
