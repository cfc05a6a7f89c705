"""Command-line entry point for the corpus jobs: ``python -m shelftag.llm <job> --source ...``."""

from shelftag.cli import main
from shelftag.llm import jobs, settings

if __name__ == "__main__":
    main(modules=[jobs], defaults=settings.CLI_DEFAULTS)
