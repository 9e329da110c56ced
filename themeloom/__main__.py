"""Entry point for ``python -m themeloom``."""

from themeloom.cli import main

if __name__ == "__main__":
    main()
