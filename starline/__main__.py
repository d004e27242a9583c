"""CLI entry point for ``python -m starline`` and ``spark-submit``."""

from starline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
