"""CLI entry point for `python -m parcelscope` and `spark-submit`."""

from parcelscope.cli import main

if __name__ == "__main__":
    main()
