"""Entry point for ``python -m marquee`` and ``spark-submit``."""

from marquee.cli import main

if __name__ == "__main__":
    main()
