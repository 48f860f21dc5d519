"""Entry point for ``python -m nightaudit``."""

from nightaudit.cli import main

main()
