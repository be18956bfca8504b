"""Entry point for ``python -m tripgrid`` and ``spark-submit``."""

from tripgrid.cli import main

if __name__ == "__main__":
    main()
