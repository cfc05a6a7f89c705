"""Entry point for ``python -m shelftag`` and for spark-submit."""

from shelftag.cli import main

if __name__ == "__main__":
    main()
