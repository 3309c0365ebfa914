"""Entry point for ``python -m edgeloom.llm``; see :mod:`cli`."""

from edgeloom.llm.cli import main

if __name__ == "__main__":
    main()
