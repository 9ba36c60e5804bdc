"""Corpus CLI entry point for `python -m ordermart.llm`."""

from ordermart.llm.cli import main

main()
