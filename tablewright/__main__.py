"""CLI entry point for ``python -m tablewright`` and spark-submit."""

from tablewright.cli import main

if __name__ == "__main__":
    main()
