"""Command-line entry point for the corpus jobs: `python -m tillstone.llm --help`."""

from tillstone.cli import main
from tillstone.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
