"""Entry point for ``python -m faultloom`` and ``spark-submit``."""

from faultloom.cli import main

if __name__ == "__main__":
    main()
