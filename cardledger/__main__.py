"""Entry point for ``python -m cardledger`` and ``spark-submit``."""

from cardledger.cli import main

if __name__ == "__main__":
    main()
