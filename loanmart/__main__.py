"""Entry point for `python -m loanmart`."""

from loanmart.cli import main

if __name__ == "__main__":
    main()
