"""Command-line interface: one subcommand per entry point, with its keyword-only parameters exposed as options."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from phenorisk.catalog import entry_points
from phenorisk.session import build_session

# Arguments are visible in process lists, so the database password is read from the environment.
PASSWORD_ENV_VAR = "PHENORISK_DB_PASSWORD"

_OPTION_HELP = {
    "store_dir": "folder of the maintained tables; without it, the job is a dry run",
    "model_dir": "folder of the saved model, if not the store's",
    "every": "keep running, and look for new files at this interval, such as '5 minutes'",
    "url": f"JDBC address of the database; its password is read from {PASSWORD_ENV_VAR}",
}


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "password":
        subparser.set_defaults(password=os.environ.get(PASSWORD_ENV_VAR))
        return
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    is_sequence = get_origin(arg_type) is Sequence
    if is_sequence:
        arg_type = get_args(arg_type)[0]
    default = (
        date.today() if parameter.name in ("run_date", "date_to") else parameter.default
    )
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=date.fromisoformat if arg_type is date else arg_type,
        nargs="+" if is_sequence else None,
        default=default,
        help=(
            _OPTION_HELP.get(parameter.name)
            if default is None
            else "default: %(default)s"
        ),
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="phenorisk", description="Weather, phenology and pest risk on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in entry_points().items():
        doc = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of previewing it",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            type=_parse_setting,
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function = entry_points()[options.pop("command")]
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("phenorisk").setLevel(logging.INFO)
    spark = build_session(settings=dict(options.pop("conf")))
    result = function(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()
