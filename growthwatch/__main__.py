"""CLI entry point for `python -m growthwatch` and `spark-submit growthwatch/__main__.py`."""

from growthwatch.cli import main

if __name__ == "__main__":
    main()
