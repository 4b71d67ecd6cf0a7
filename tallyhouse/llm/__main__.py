"""CLI entry point for the corpus jobs."""

from tallyhouse.catalog import discover_jobs
from tallyhouse.cli import main
from tallyhouse.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
