"""CLI entry point. Run ``python -m runaudit`` or pass this file to ``spark-submit``."""

from runaudit.cli import main

main()
