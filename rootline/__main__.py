"""Entry point for ``python -m rootline`` and ``spark-submit``."""

from rootline.cli import main

if __name__ == "__main__":
    main()
