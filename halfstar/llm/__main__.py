"""CLI entry point for the corpus jobs: ``python -m halfstar.llm``."""

from halfstar.cli import main
from halfstar.jobs import discover_jobs
from halfstar.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
