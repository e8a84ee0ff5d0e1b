"""Command-line entry point."""

from wardbook.cli import main

if __name__ == "__main__":
    main()
