"""Command-line interface: ``python -m wardcast JOB --data-dir FOLDER [options]``.

Each job is a subcommand whose options are generated from its function parameters.
"""

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from wardcast import plans, streaming
from wardcast.operators.gates import ReleaseBlocked
from wardcast.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def find_module_jobs(module: ModuleType) -> Jobs:
    """Find public functions defined in ``module`` that take ``spark`` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_local_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        takes_session = list(signature.parameters)[:1] == ["spark"]
        if (
            is_local_public
            and takes_session
            and signature.return_annotation is DataFrame
        ):
            jobs[name] = function
    return jobs


def discover_jobs() -> Jobs:
    """Return all jobs in the ``plans`` and ``streaming`` packages, sorted by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def _settings_parser(default: Any) -> Callable[[str], Any]:
    """Build a parser that applies a JSON object of field overrides to the ``default`` dataclass."""

    def settings(argument: str) -> Any:
        overrides = json.loads(argument)
        field_names = [field.name for field in dataclasses.fields(default)]
        if not isinstance(overrides, dict) or not set(overrides) <= set(field_names):
            raise argparse.ArgumentTypeError(
                f"expected a JSON object with some of {field_names}"
            )
        fields = {
            name: tuple(x) if isinstance(x, list) else x
            for name, x in overrides.items()
        }
        return dataclasses.replace(default, **fields)

    return settings


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type, required = parameter.annotation, parameter.default is parameter.empty
    if isinstance(param_type, UnionType):
        (param_type,) = (
            member for member in get_args(param_type) if member is not NoneType
        )
    if param_type is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif dataclasses.is_dataclass(param_type):
        option_kwargs = {"type": _settings_parser(parameter.default), "metavar": "JSON"}
    elif get_origin(param_type) is Sequence:
        option_kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    else:
        option_kwargs = {"type": _PARSERS.get(param_type, param_type)}
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=None if required else f"default: {parameter.default}",
        **option_kwargs,
    )


def build_parser(available: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (available or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save-to", help="a new folder to write the result to, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> int:
    """Run one job. The exit status is 1 if a release or promotion was blocked."""
    options = vars(build_parser(available).parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    save_to = options.pop("save_to")
    spark = build_session()
    try:
        result_df = job(spark, **options)
    except ReleaseBlocked as error:
        print(error, file=sys.stderr)
        return 1
    if save_to:
        result_df.write.parquet(save_to)
        result_df = spark.read.parquet(save_to)
    result_df.show(rows_to_show, truncate=False)
    return 0
