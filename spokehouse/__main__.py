"""CLI entry point. Run ``python -m spokehouse`` or pass this file to ``spark-submit``."""

from spokehouse.cli import main

if __name__ == "__main__":
    main()
