"""Entry point for ``python -m moundline`` and ``spark-submit``."""

from moundline.cli import main

main()
