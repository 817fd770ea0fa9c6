"""CLI entry point: `python -m flybyte --help`."""

from flybyte.cli import main

main()
