"""CLI entry point, run with ``python -m rigtally`` or as a spark-submit script."""

from rigtally.cli import main

if __name__ == "__main__":
    main()
