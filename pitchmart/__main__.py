"""Entry point for `python -m pitchmart` and `spark-submit`."""

from pitchmart.cli import main

if __name__ == "__main__":
    main()
