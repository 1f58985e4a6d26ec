"""Entry point for `python -m waytally` and `spark-submit`."""

from waytally.cli import main

if __name__ == "__main__":
    main()
