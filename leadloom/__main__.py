"""Entry point for ``python -m leadloom`` and ``spark-submit``."""

from leadloom.cli import main

raise SystemExit(main())
