"""Entry point for `python -m snapledger` and `spark-submit`."""

from snapledger.cli import main

if __name__ == "__main__":
    main()
