"""Command-line interface: one subcommand per job, with job parameters exposed as options."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from typing import Any, get_args

from velocensus.catalog import JOBS, Job
from velocensus.errors import DataQualityError
from velocensus.session import start_session
from velocensus.sources.live import ApiKey, LiveResponseSource
from velocensus.sources.services import Endpoints
from velocensus.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    options = parser.parse_args(argv)
    job = JOBS[options.job]
    spark = start_session(options.local_cores)
    try:
        result_df = job(spark, options.input_dir, **job_arguments(job, options))
    except (DataQualityError, FileNotFoundError) as error:
        parser.exit(1, f"{options.job}: {error}\n")
    if options.save:
        result_df.write.parquet(options.save)
        result_df = spark.read.parquet(options.save)
    result_df.show(options.show, truncate=60)


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = ArgumentParser(prog="velocensus")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument("input_dir", help="the folder of input tables")
        for parameter in _job_parameters(job):
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        subparser.add_argument("--local-cores", type=int, help="run on this machine")
    return parser


def job_arguments(job: Job, options: Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments from the parsed options."""

    def resolve_argument(name: str) -> Any:
        match name:
            case "pace":
                return TriggerConfig(
                    options.batches, options.max_files, options.interval
                )
            case "endpoints":
                return Endpoints(
                    options.directory_url, options.detail_url, options.weather_url
                )
            case "source":
                api_keys = {
                    kind: ApiKey(*key_args) for kind, *key_args in options.api_key
                }
                live_source = LiveResponseSource(
                    options.connections, options.pause, api_keys=api_keys
                )
                return live_source if options.live else None
        return getattr(options, name)

    return {
        parameter.name: resolve_argument(parameter.name)
        for parameter in _job_parameters(job)
    }


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_parameter(subparser: ArgumentParser, parameter: inspect.Parameter) -> None:
    def add_option(name: str, arg_type: type, default: Any) -> None:
        subparser.add_argument(
            name, type=arg_type, default=default, help="default: %(default)s"
        )

    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    match parameter.name:
        case "output_dir":
            subparser.add_argument(
                "output_dir", help="the folder for what the job stores"
            )
        case "pace":
            add_option("--batches", int, TriggerConfig.batches)
            add_option("--max-files", int, TriggerConfig.max_files)
            subparser.add_argument("--interval", help="keep running, as in '1 minute'")
        case "endpoints":
            for service in ("directory", "detail", "weather"):
                add_option(f"--{service}-url", str, getattr(Endpoints, service))
        case "source":
            subparser.add_argument(
                "--live", action="store_true", help="ask the services over HTTP"
            )
            add_option("--connections", int, LiveResponseSource.connections)
            add_option("--pause", float, LiveResponseSource.pause)
            subparser.add_argument(
                "--api-key",
                nargs=3,
                action="append",
                default=[],
                metavar=("KIND", "PARAMETER", "VARIABLE"),
                help="send an environment variable of the executors as a query parameter",
            )
        case _ if parameter.annotation is bool:
            subparser.add_argument(flag, action="store_true")
        case _ if parameter.default == ():
            subparser.add_argument(flag, nargs="+", type=arg_type, default=())
        case _:
            add_option(flag, arg_type, parameter.default)
