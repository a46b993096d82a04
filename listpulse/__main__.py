"""Entry point for ``python -m listpulse`` and for ``spark-submit``."""

from listpulse.cli import main

if __name__ == "__main__":
    main()
