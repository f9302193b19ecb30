"""Run any job from the command line. A job's arguments and help come from its function."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanmart.jobs import JOBS, OPERATIONS
from loanmart.runtime import TempTableScope, build_session
from loanmart.sources.warehouse import Warehouse

_ARG_CONVERTERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Warehouse: str,
}
_CSV_DIALECT = {"header": "true", "escape": '"'}

# Dates that control how a job modifies the warehouse must be passed explicitly.
_REQUIRED_OPTIONS = ("quarter", "before")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to `--output`, or show the first rows if no output is set."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output", None)
    output_format = args.pop("format", None)
    options = dict(args.pop("option", ()))

    spark = build_session(f"loanmart {job.__name__}")
    for name, param_type in _get_parameter_types(job).items():
        if param_type is SparkSession:
            args[name] = spark
        elif param_type is Warehouse:
            args[name] = Warehouse(spark, args[name])
    with TempTableScope():
        _write_result(job(**args), output_path, output_format, options)


def _write_result(
    result: DataFrame | StreamingQuery | None,
    output_path: str | None,
    output_format: str | None,
    options: dict[str, str],
) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path or options:
        result.write.options(
            **(_CSV_DIALECT if output_format == "csv" else {}) | options
        ).save(output_path, output_format)
    elif result is not None:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*JOBS.values(), *OPERATIONS):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for name, param_type in _get_parameter_types(job).items():
            if param_type is not SparkSession:
                _add_argument(
                    subparser, inspect.signature(job).parameters[name], param_type
                )
        if get_type_hints(job)["return"] is DataFrame:
            subparser.add_argument(
                "--output", help="a new folder to write the returned rows to"
            )
            subparser.add_argument(
                "--format", default="parquet", help="any Spark sink, such as csv"
            )
            subparser.add_argument(
                "--option",
                nargs=2,
                action="append",
                default=[],
                metavar=("NAME", "VALUE"),
                help="an option of that sink; may be repeated",
            )
    return parser


def _get_parameter_types(job: Callable) -> dict[str, type]:
    return {
        name: param_type
        for name, param_type in get_type_hints(job).items()
        if name != "return"
    }


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, param_type: type
) -> None:
    options = {}
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is Sequence:
        param_type, options["nargs"] = get_args(param_type)[0], "+"
    options["type"] = _ARG_CONVERTERS.get(param_type, param_type)

    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.name == "as_of" and parameter.default:
        today = datetime.now(UTC).date()
        parser.add_argument(flag, default=today, help="default: today", **options)
    elif parameter.name in _REQUIRED_OPTIONS:
        parser.add_argument(flag, required=True, **options)
    elif parameter.name == "load_time":
        parser.add_argument(
            flag, default=datetime.now(UTC), help="default: now", **options
        )
    else:
        default = parameter.default
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **options
        )
