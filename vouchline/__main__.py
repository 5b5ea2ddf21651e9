"""CLI entry point for ``python -m vouchline`` and ``spark-submit``."""

from vouchline.cli import main

main()
