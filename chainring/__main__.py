"""Entry point for ``python -m chainring`` and ``spark-submit``."""

from chainring.cli import main

if __name__ == "__main__":
    main()
