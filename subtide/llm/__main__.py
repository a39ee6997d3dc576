"""Run a corpus job and write its whole result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from subtide.llm.queries import JOBS
from subtide.runtime import open_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m subtide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="folder of documents.parquet and the other tables",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(
        open_session(f"subtide {options.job.__name__}"), options.source
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
