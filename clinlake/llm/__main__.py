"""CLI entry point: ``python -m clinlake.llm <job> <input_dir> [--output <folder>]``."""

from clinlake import cli
from clinlake.llm import queries

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(queries))
