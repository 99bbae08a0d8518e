"""Run a job with ``python -m claimgauge`` or by passing this file to ``spark-submit``."""

from claimgauge.cli import main

if __name__ == "__main__":
    main()
