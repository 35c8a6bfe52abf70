"""Entry point for `python -m decklens` and `spark-submit`."""

from decklens.cli import main

if __name__ == "__main__":
    main()
