"""Entry point for ``python -m afterward`` and for ``spark-submit``."""

from afterward.cli import main

if __name__ == "__main__":
    main()
