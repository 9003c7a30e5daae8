"""Entry point for ``python -m tidemark`` and ``spark-submit``."""

from tidemark.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
