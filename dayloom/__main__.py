"""Entry point for ``python -m dayloom`` and for ``spark-submit``."""

from dayloom.cli import main

if __name__ == "__main__":
    main()
