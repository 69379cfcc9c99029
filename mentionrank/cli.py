"""Run any job from the command line: ``python -m mentionrank <job> <input folder> [options]``.

Each job's CLI options are derived from its function signature.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from mentionrank.defaults import CatalogSettings
from mentionrank.jobs import JOBS
from mentionrank.session import build_session
from mentionrank.sources.service import RateLimit
from mentionrank.streaming.runner import TriggerConfig

# Settings classes whose fields are exposed as CLI options, with the parser for each field.
_SETTINGS_PARSERS = {
    CatalogSettings: {
        "shop": str,
        "endpoint": str,
        "stop_words": str,
        "bracket_patterns": str,
    },
    TriggerConfig: {"interval": str, "files_per_batch": int, "lateness": str},
    RateLimit: {"per_second": float},
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = param.annotation
    if param_type in _SETTINGS_PARSERS:
        for name, parse in _SETTINGS_PARSERS[param_type].items():
            default = getattr(param.default, name)
            nargs = "*" if isinstance(default, tuple) else None
            parser.add_argument(
                _to_cli_flag(name), type=parse, nargs=nargs, default=default
            )
    elif param.default is param.empty:
        parser.add_argument(_to_cli_flag(param.name), required=True)
    else:
        time_parsers = {datetime: _parse_timestamp, datetime | None: _parse_timestamp}
        parse = {**time_parsers, int: int, float: float, Sequence[int]: int}.get(
            param_type, str
        )
        parser.add_argument(
            _to_cli_flag(param.name),
            type=parse,
            nargs="+" if param_type in (Sequence[int], Sequence[str]) else None,
            default=param.default,
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("mentionrank", description=__doc__.splitlines()[0])
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument(
            "input_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument("--output", help="write the result to this new folder")
        for param in _get_job_parameters(job):
            _add_option(subparser, param)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job with the parsed options."""
    job, values = JOBS[args.job], vars(args)
    options = {
        param.name: (
            param.annotation(
                **{name: values[name] for name in _SETTINGS_PARSERS[param.annotation]}
            )
            if param.annotation in _SETTINGS_PARSERS
            else values[param.name]
        )
        for param in _get_job_parameters(job)
    }
    return job(spark, args.input_dir, **options)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mentionrank").setLevel(logging.INFO)
    result_df = run_job(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(100, truncate=80)
