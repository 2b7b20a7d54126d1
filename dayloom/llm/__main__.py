"""Command-line entry point for the corpus jobs: ``python -m dayloom.llm list`` or ``run``."""

from dayloom.cli import get_module_jobs, main
from dayloom.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
