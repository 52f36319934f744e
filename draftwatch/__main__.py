"""CLI entry point for ``python -m draftwatch`` and ``spark-submit``."""

from draftwatch.cli import main

raise SystemExit(main())
