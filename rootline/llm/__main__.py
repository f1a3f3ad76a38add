"""Entry point for ``python -m rootline.llm`` and ``spark-submit``."""

from rootline.llm.cli import main

if __name__ == "__main__":
    main()
