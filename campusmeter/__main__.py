"""Entry point for ``python -m campusmeter`` and ``spark-submit``."""

from campusmeter.cli import main

if __name__ == "__main__":
    main()
