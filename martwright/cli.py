"""Run one job and show or store its result.

Dates and times are ISO text in UTC, or the words today and now.

Options may also be read from a file named as @FILE, one per line, which keeps keys and passwords off the
command line.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from types import UnionType
from typing import get_args, get_origin

from martwright.jobs import Job, get_all_jobs
from martwright.session import build_session


def _moment(text: str) -> datetime:
    """Parse an ISO timestamp, or 'now', into a naive UTC datetime."""
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _day(text: str) -> date:
    return _moment("now").date() if text == "today" else date.fromisoformat(text)


# Option parsers for parameter types whose constructor cannot parse a string.
PARSERS = {date: _day, datetime: _moment, bytes: bytes.fromhex, Mapping: json.loads}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, function in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, 20 rows are shown",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    arguments = vars(build_parser(jobs).parse_args(argv))
    function = arguments.pop("function")
    output = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    result = function(build_session(f"martwright {function.__name__}"), **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` options for a job parameter. An omitted argument uses the job's default."""
    param_type = parameter.annotation
    is_required = parameter.default is inspect.Parameter.empty
    options = {"required": is_required, "default": argparse.SUPPRESS}
    if not is_required and parameter.default:
        values = (
            parameter.default
            if isinstance(parameter.default, tuple)
            else [parameter.default]
        )
        options["help"] = f"default: {' '.join(map(str, values))}"
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return options | {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        param_type, options["nargs"] = get_args(param_type)[0], "+"
    return options | {
        "type": PARSERS.get(get_origin(param_type) or param_type, param_type)
    }
