"""Run a corpus job from the command line: ``python -m kinfold.llm <job> --data-dir <folder> ...``."""

from kinfold.cli import get_module_jobs, main
from kinfold.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
