"""Entry point for `python -m rampside.llm`."""

from rampside.llm.cli import main

if __name__ == "__main__":
    main()
