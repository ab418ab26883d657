"""CLI entry point. Run `python -m heftbook`, or pass this file to `spark-submit`."""

from heftbook.cli import main

if __name__ == "__main__":
    main()
