"""Run a job from the command line and write its result as Parquet."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from gridmix import catalog
from gridmix.session import build_session
from gridmix.sources.fetching import Service
from gridmix.storage.report import RejectionReport

WEATHER_API_KEY_ENV_VAR = "WEATHER_API_KEY"


def _day(text: str) -> date | None:
    return None if text == "today" else date.fromisoformat(text)


def _parse_datetime_arg(text: str) -> datetime | None:
    return None if text == "now" else datetime.fromisoformat(text)


# argparse settings by type annotation. Job options of other types are not exposed on the CLI.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": _day},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": _parse_datetime_arg},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    docstring = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--out", help="a new folder for the result; without one, it is previewed"
    )
    parameters = inspect.signature(job).parameters
    if "report" in parameters:
        parser.add_argument("--report", help="a new folder for what the job reports")
        parser.add_argument(
            "--strict", action="store_true", help="fail on any refused input"
        )
    for param in parameters.values():
        if (
            param.kind is param.KEYWORD_ONLY
            and param.annotation in _ARGPARSE_KWARGS_BY_TYPE
        ):
            required = param.default is param.empty
            parser.add_argument(
                "--" + param.name.replace("_", "-"),
                required=required,
                default=param.default,
                help="required" if required else "default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    jobs = catalog.jobs()
    parser = argparse.ArgumentParser(prog="gridmix", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_subcommand(subparsers, name, job)
    options = vars(parser.parse_args(argv))

    job = jobs[options.pop("job")]
    data_dir = options.pop("data")
    output_dir = options.pop("out")
    if "report" in options:
        options["report"] = RejectionReport(options["report"], options.pop("strict"))
    if "credential" in options:
        options["credential"] = options["credential"] or os.environ.get(
            WEATHER_API_KEY_ENV_VAR
        )
    if "service" in inspect.signature(job).parameters:
        options["service"] = Service(credential=os.environ.get(WEATHER_API_KEY_ENV_VAR))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gridmix").setLevel(logging.INFO)
    result = job(
        SparkSession.getActiveSession() or build_session(), data_dir, **options
    )
    if output_dir is None:
        result.show(truncate=False)
    else:
        result.write.parquet(output_dir)
