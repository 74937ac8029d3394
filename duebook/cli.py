"""Command-line interface: ``python -m duebook JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from duebook.catalog import JOBS, TOPICS
from duebook.errors import DuebookError
from duebook.operators.assistant import TextModel
from duebook.session import build_session
from duebook.sources.outputs import OutputFolder

log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a job, print and optionally save its result, and return the exit code."""
    options = vars(build_parser().parse_args(arguments))
    name, data_dir, show, save_to = (
        options.pop(key) for key in ("job", "data_dir", "show", "save_to")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    if "output_dir" in options and not options["output_dir"]:
        log.warning(
            "without --output-dir, what this job stores goes to a scratch folder and may not be kept"
        )
    spark = build_session()
    try:
        result = JOBS[name](spark, data_dir, **options)
        if save_to:
            result = OutputFolder(spark, save_to).store(name, result)
        result.show(show, truncate=60)
    except DuebookError as exc:
        print(f"{name}: {exc}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword-only parameters as options."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="duebook", epilog=_format_job_list(), formatter_class=formatter
    )
    commands = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of the jobs below"
    )
    for name, job in JOBS.items():
        command = commands.add_parser(
            name, description=inspect.getdoc(job), formatter_class=formatter
        )
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
        command.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="also store the result as FOLDER/JOB.parquet",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
    return parser


def _format_job_list() -> str:
    lines = []
    for topic, jobs in TOPICS.items():
        lines += [
            f"{topic}:",
            *(
                f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
            "",
        ]
    return "\n".join(lines)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option, inferring its type from the default. Parameters that require Python objects are skipped."""
    default = parameter.default

    def add(help_text: str = f"default: {default}", **kwargs) -> None:
        command.add_argument(
            "--" + parameter.name.replace("_", "-"),
            default=default,
            help=help_text,
            **kwargs,
        )

    if isinstance(default, bool):
        add(action=argparse.BooleanOptionalAction)
    elif isinstance(default, date):
        add(f"yyyy-mm-dd or 'today' (default: {default})", type=_day)
    elif isinstance(default, (int, float, str)):
        add(type=type(default))
    elif isinstance(default, Decimal):
        add(type=float)
    elif isinstance(default, tuple):
        add(type=_day if isinstance(default[0], date) else type(default[0]), nargs="+")
    elif isinstance(default, Mapping):
        add("a JSON object", type=json.loads, metavar="JSON")
    elif dataclasses.is_dataclass(default):
        fields = ", ".join(field.name for field in dataclasses.fields(default))
        add(
            f"a JSON object with any of: {fields}",
            type=lambda text: dataclasses.replace(default, **json.loads(text)),
        )
    elif parameter.name == "model":
        add(
            "a function from prompt to reply",
            type=_text_model,
            metavar="MODULE:FUNCTION",
        )
    elif parameter.name == "view":
        add("a query on the table ledger that narrows the accounts", metavar="SQL")
    elif parameter.name.endswith("_dir"):
        add("a folder", metavar="FOLDER")


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _text_model(name: str) -> TextModel:
    return TextModel(name, pkgutil.resolve_name(name))
