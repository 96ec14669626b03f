"""Entry point for ``python -m rowgate``."""

from rowgate.cli import main

raise SystemExit(main())
