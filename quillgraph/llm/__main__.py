"""Command-line entry point: ``python -m quillgraph.llm <job> --data <folder> --out <folder>``."""

from quillgraph import cli
from quillgraph.llm.queries import JOBS

if __name__ == "__main__":
    cli.main(jobs=JOBS)
