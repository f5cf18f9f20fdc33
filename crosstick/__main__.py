"""CLI entry point."""

from crosstick.cli import main

if __name__ == "__main__":
    main()
