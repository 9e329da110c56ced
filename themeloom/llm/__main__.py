"""CLI entry point for the corpus jobs: ``python -m themeloom.llm JOB DATA_DIR [options]``."""

from themeloom.cli import main
from themeloom.jobs import discover_jobs
from themeloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
