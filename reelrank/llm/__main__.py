"""Run a corpus query from the command line."""

from reelrank import cli
from reelrank.llm import queries

cli.main(modules=[queries])
