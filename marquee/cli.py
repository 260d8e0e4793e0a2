"""Run any query from the command line: ``python -m marquee --help``."""

import argparse
import inspect
from collections.abc import Sequence

from marquee.queries import discover_queries
from marquee.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one argument per query parameter."""
    parser = argparse.ArgumentParser(
        prog="marquee", description="Weekly cinema takings on Spark."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in sorted(discover_queries().items()):
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result there instead of showing it",
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            _add_parameter(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and either show its first rows or save the full result as Parquet."""
    options = vars(build_parser().parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("save")
    result = query(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    elif "position" in result.columns:
        result.orderBy("position").show(truncate=40)
    else:
        result.show(truncate=40)


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    param_type = parameter.annotation
    default = parameter.default
    if default is parameter.empty:
        subparser.add_argument(name, type=param_type)
    else:
        option = "--" + name.replace("_", "-")
        type_kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if param_type is bool
            else {"type": param_type}
        )
        subparser.add_argument(
            option, default=default, help="default: %(default)r", **type_kwargs
        )
