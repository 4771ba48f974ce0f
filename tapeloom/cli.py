"""Run a batch or streaming market data job. Job parameters are exposed as command-line options."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType
from typing import Any, get_args, get_origin

from tapeloom.catalog import (
    discover_batch_jobs,
    discover_streaming_jobs,
    get_required_params,
)
from tapeloom.session import build_session
from tapeloom.streaming.runner import read_inbox_stream


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command-line interface."""
    run_command(
        build_parser(
            "tapeloom", __doc__, discover_batch_jobs(), discover_streaming_jobs()
        ),
        argv,
    )


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Parse the arguments with a parser from :func:`build_parser` and run the selected job."""
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tapeloom").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    function = options.pop("function")
    if "inbox" in options:
        stream = read_inbox_stream(
            spark, options.pop("inbox"), table=get_required_params(function)[0]
        )
        function(stream, **options).awaitTermination()
        return
    save_to = options.pop("save_to")
    num_rows = options.pop("show")
    result = function(spark, **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows)


def build_parser(
    program: str,
    description: str,
    batch_jobs: Mapping[str, Callable],
    streaming_jobs: Mapping[str, Callable],
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per batch or streaming job."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")

    def add_command(name: str, function: Callable) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function).replace("``", "")
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.default is not parameter.empty:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=_get_option_parser(parameter.annotation),
                    default=parameter.default,
                    metavar=(
                        "yyyy/MM/dd"
                        if dt.date in get_args(parameter.annotation)
                        else None
                    ),
                    help=None if parameter.default is None else "default: %(default)s",
                )
        return command

    for name, job in batch_jobs.items():
        command = add_command(name, job)
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--save-to", help="a new folder for the result, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
    for name, start_stream in streaming_jobs.items():
        command = add_command(name, start_stream)
        command.add_argument(
            "inbox",
            help=f"where Parquet files of {get_required_params(start_stream)[0]} arrive",
        )
        command.add_argument(
            "out_dir", help="the folder of the stream's tables and checkpoint"
        )
    return parser


def _get_option_parser(annotation: Any) -> Callable[[str], Any]:
    """Return a function that parses an option value of the annotated type.

    Dates remain strings, lists are comma-separated, and ``none`` sets an optional value to None.
    """
    value_types = get_args(annotation) or (annotation,)
    parsers = {
        int: int,
        float: float,
        bool: _parse_bool,
        dt.time: dt.time.fromisoformat,
    }
    parse = parsers.get(value_types[0], str)

    def option(text: str) -> Any:
        if get_origin(annotation) is Sequence:
            return [parse(part) for part in text.split(",")]
        return None if NoneType in value_types and text == "none" else parse(text)

    return option


def _parse_bool(text: str) -> bool:
    if text not in ("true", "false"):
        raise argparse.ArgumentTypeError("must be true or false")
    return text == "true"
