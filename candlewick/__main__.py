"""CLI entry point for ``python -m candlewick`` and ``spark-submit``."""

from candlewick.cli import main

main()
