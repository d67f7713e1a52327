"""Entry point for ``python -m tidytill`` and for ``spark-submit``."""

from tidytill.cli import main

if __name__ == "__main__":
    main()
