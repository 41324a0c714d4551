"""Launcher for spark-submit: runs a job by name, like ``python -m ratekit``."""

from ratekit.__main__ import main

if __name__ == "__main__":
    raise SystemExit(main())
