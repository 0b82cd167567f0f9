"""Entry point for `python -m emberline` and for spark-submit."""

from emberline.cli import main

raise SystemExit(main())
