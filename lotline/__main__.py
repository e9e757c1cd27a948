"""Command-line entry point."""

from lotline.cli import main

if __name__ == "__main__":
    main()
