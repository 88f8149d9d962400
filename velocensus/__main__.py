"""Entry point for ``python -m velocensus`` and spark-submit."""

from velocensus.cli import main

if __name__ == "__main__":
    main()
