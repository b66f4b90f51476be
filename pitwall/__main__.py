"""Entry point for ``python -m pitwall`` and for ``spark-submit``."""

from pitwall.cli import main

if __name__ == "__main__":
    main()
