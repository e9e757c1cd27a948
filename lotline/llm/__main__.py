"""Run a corpus job from the command line: ``python -m lotline.llm JOB DATA_DIR``."""

from lotline.cli import discover_jobs, main
from lotline.llm import jobs

if __name__ == "__main__":
    main(known=discover_jobs(jobs))
