"""Entry point for ``python -m starcask``."""

from starcask.cli import main

if __name__ == "__main__":
    main()
