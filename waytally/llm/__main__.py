"""`python -m waytally.llm`: the command line, offering the corpus jobs."""

from waytally.catalog import discover_jobs
from waytally.cli import main
from waytally.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
