"""Entry point for `python -m rampside` and for `spark-submit`."""

from rampside.cli import main

if __name__ == "__main__":
    main()
