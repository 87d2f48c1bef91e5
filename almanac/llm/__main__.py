"""CLI entry point for corpus jobs: ``python -m almanac.llm --help``."""

from almanac.cli import main
from almanac.jobs import get_module_jobs
from almanac.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
