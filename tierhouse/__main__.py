"""Entry point for `python -m tierhouse` and for `spark-submit`."""

from tierhouse.cli import main

main()
