"""CLI entry point. Run `python -m tagtide`, or pass this file to `spark-submit`."""

from tagtide.cli import main

if __name__ == "__main__":
    main()
