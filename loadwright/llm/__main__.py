"""Entry point for ``python -m loadwright.llm`` and ``spark-submit``."""

from loadwright.llm.cli import main

if __name__ == "__main__":
    main()
