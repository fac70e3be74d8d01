"""Command-line interface. Logs are written to stderr as JSON lines, and the job summary to stdout."""

import argparse
import inspect
import json
import logging
import socket
from collections.abc import Callable, Sequence
from datetime import date, datetime

from tarnflow.commands import COMMANDS
from tarnflow.plans.convert import Days
from tarnflow.service_log import LOGGER, ServiceLogFormatter
from tarnflow.session import build_session

# argparse options for each parameter annotation. Unlisted types are parsed as strings.
_ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    Days: {"type": Days, "metavar": "|".join(selection.value for selection in Days)},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    handler = logging.StreamHandler()
    process_name = (
        args.pop("process_name") or f"{command.__name__}-{socket.gethostname()}"
    )
    handler.setFormatter(ServiceLogFormatter(process_name))
    LOGGER.addHandler(handler)
    LOGGER.setLevel(logging.INFO)
    try:
        print(json.dumps(command(build_session(), **args), default=str))
    finally:
        LOGGER.removeHandler(handler)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Parameters without a default are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        prog="tarnflow",
        description="Jobs and reports of an event lake on Spark.",
        epilog="A broker is kafka://HOST:PORT[,HOST:PORT][/TOPIC[,TOPIC]], or a folder that stands in for one.",
    )
    parser.add_argument("--process-name", help="the name under which this process logs")
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_arguments(
            subcommands.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {})
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                **options,
            )
