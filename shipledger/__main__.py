"""Entry point for ``python -m shipledger`` and ``spark-submit``."""

from shipledger.cli import main

if __name__ == "__main__":
    main()
