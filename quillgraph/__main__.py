"""Entry point for running a job with ``python -m quillgraph`` or ``spark-submit``."""

from quillgraph.cli import main

if __name__ == "__main__":
    main()
