"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from tillworks.jobs import Job, discover_jobs
from tillworks.session import build_session
from tillworks.streaming.runner import Pace

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# Parser for each type annotation. Lists and mappings are passed as JSON.
ARGUMENT_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Sequence[date]: lambda text: [date.fromisoformat(day) for day in json.loads(text)],
}


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, publishes: bool
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    default = parameter.default
    if default is inspect.Parameter.empty:
        subparser.add_argument(parameter.name, type=ARGUMENT_PARSERS[annotation])
    elif annotation is Pace:
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: 128 MB for each task"
        )
        subparser.add_argument("--every", help="keep running, such as every '1 minute'")
    elif annotation is bool:
        subparser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif annotation in (date, datetime) and publishes:
        # Require an explicit date: a report can be rerun, but a wrong closing date is persisted.
        subparser.add_argument(option, type=ARGUMENT_PARSERS[annotation], required=True)
    else:
        parse_fn = ARGUMENT_PARSERS.get(annotation, json.loads)
        subparser.add_argument(
            option, type=parse_fn, default=default, help="default: %(default)s"
        )


def _add_command(subparsers: argparse._SubParsersAction, name: str, job: Job) -> None:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(job=job)
    parameters = inspect.signature(job).parameters
    for parameter in list(parameters.values())[1:]:
        _add_parameter(subparser, parameter, publishes="target" in parameters)
    result_group = subparser.add_argument_group("the result")
    result_group.add_argument("--output", help="a new folder for all its rows")
    result_group.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    result_group.add_argument(
        "--expect-empty", action="store_true", help="fail if it has any row"
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description="Run one job.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        _add_command(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and write its result to ``--output``, or show the first rows if that is unset."""
    args = vars(build_parser(jobs).parse_args(argv))
    job, output, output_format, expect_empty = map(
        args.pop, ("job", "output", "format", "expect_empty")
    )
    if "every" in args:
        args["pace"] = Pace(args.pop("files_per_batch"), args.pop("every"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)

    result = job(build_session(), **args)
    if output:
        result.write.save(output, output_format, **FORMAT_OPTIONS[output_format])
    else:
        result.show(truncate=60)
    if expect_empty and not result.isEmpty():
        raise SystemExit(f"{job.__name__} found rows")
