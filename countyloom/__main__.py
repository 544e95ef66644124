"""Entry point for `python -m countyloom` and for spark-submit."""

from countyloom.cli import main

main()
