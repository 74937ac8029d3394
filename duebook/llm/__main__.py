"""Command-line interface: ``python -m duebook.llm JOB DATA_DIR RESULT_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from duebook.llm.queries import JOBS
from duebook.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a job on a directory of corpus tables and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="duebook.llm", description=inspect.getdoc(main)
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=inspect.getdoc(job))
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "result_dir", help="a new folder for the result, as Parquet"
        )
        command.set_defaults(job=job)
    options = parser.parse_args(arguments)
    options.job(build_session(), options.data_dir).write.parquet(options.result_dir)


if __name__ == "__main__":
    main()
