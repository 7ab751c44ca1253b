"""Command-line interface for the text operators: ``python -m trapline.llm JOB DATA_DIR [--save FOLDER]``."""

from __future__ import annotations

from collections.abc import Sequence

from trapline import cli
from trapline.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, cli.discover_jobs(queries))


if __name__ == "__main__":
    main()
