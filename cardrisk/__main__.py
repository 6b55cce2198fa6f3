"""Entry point for the command-line interface."""

from cardrisk.cli import main

if __name__ == "__main__":
    main()
