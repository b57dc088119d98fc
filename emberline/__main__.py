"""Entry point for ``python -m emberline``."""

from emberline.cli.main import main

main()
