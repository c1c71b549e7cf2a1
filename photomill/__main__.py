"""Entry point for ``python -m photomill`` and ``spark-submit``."""

from photomill.cli import main

if __name__ == "__main__":
    main()
