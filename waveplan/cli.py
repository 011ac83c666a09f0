"""Command-line interface: `python -m waveplan JOB SOURCE [options]`. Options are derived from job parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from waveplan.catalog import JOBS
from waveplan.plans.stored import with_stored_tables
from waveplan.session import build_session
from waveplan.sources.warehouse import Warehouse

_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


# Argparse settings for parameters whose type cannot be inferred because they default to None.
_UNTYPED_OPTIONS = {
    "guids": {"nargs": "+"},
    "attributes": {"nargs": "+"},
    "assignments": {"nargs": "+", "action": _KeyValueAction, "metavar": "GUID=WAVE"},
    "directories": {
        "nargs": "+",
        "action": _KeyValueAction,
        "metavar": "ORGANIZATION=EXPORT",
    },
    "tables": {"nargs": "+"},
    "files_per_batch": {"type": int},
    "options": {"nargs": "+", "action": _KeyValueAction, "metavar": "KEY=VALUE"},
}

# Schedulers only see the exit status, so the CLI fails on a rejected snapshot unless `--no-strict` is passed.
_CLI_DEFAULTS = {"strict": True}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="waveplan", description="Plan mailbox migrations on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="the folder of source tables")
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--stored",
            help="a migration database whose loaded tables replace the source's",
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are shown",
        )
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "csv", "json", "orc")
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write or show its result."""
    options = vars(build_parser().parse_args(argv))
    job_name, warehouse_path, output_path, file_format = map(
        options.pop, ("job", "stored", "output", "format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waveplan").setLevel(logging.INFO)
    spark = build_session()
    if warehouse_path:
        options["source"] = with_stored_tables(
            Warehouse(spark, warehouse_path), options["source"]
        )
    result = JOBS[job_name](spark, **options)
    if output_path:
        result.write.save(
            output_path,
            file_format,
            **_VERBATIM_CSV_OPTIONS if file_format == "csv" else {},
        )
    else:
        result.show()


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        match parameter.default:
            case bool():
                argument_kwargs = {"action": argparse.BooleanOptionalAction}
            case int() | float():
                argument_kwargs = {"type": type(parameter.default)}
            case tuple():
                argument_kwargs = {"nargs": "*"}
            case _:
                argument_kwargs = _UNTYPED_OPTIONS.get(parameter.name, {})
        flag = "--" + parameter.name.replace("_", "-")
        default = _CLI_DEFAULTS.get(parameter.name, parameter.default)
        subparser.add_argument(
            flag, default=default, help="default: %(default)s", **argument_kwargs
        )
