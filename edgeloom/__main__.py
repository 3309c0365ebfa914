"""CLI entry point for ``python -m edgeloom``."""

from edgeloom.cli import main

if __name__ == "__main__":
    main()
