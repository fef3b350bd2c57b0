"""CLI entry point for ``python -m meadowgrid`` and ``spark-submit``."""

from meadowgrid.cli import main

if __name__ == "__main__":
    main()
