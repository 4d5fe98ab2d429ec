"""Entry point for ``python -m heatledger`` and ``spark-submit``."""

from heatledger.cli import main

if __name__ == "__main__":
    main()
