"""Entry point for ``python -m alertloom`` and for ``spark-submit``."""

from alertloom.cli import main

if __name__ == "__main__":
    main()
