"""Entry point for `python -m pharmalake` and for spark-submit."""

from pharmalake.cli import main

if __name__ == "__main__":
    main()
