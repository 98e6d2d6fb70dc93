"""Entry point for running a training-data job with `python -m tillhouse.llm` or `spark-submit`."""

from tillhouse.cli import discover_jobs, main
from tillhouse.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
