"""Entry point for ``python -m propensa`` and ``spark-submit``."""

from propensa.cli import main

if __name__ == "__main__":
    main()
