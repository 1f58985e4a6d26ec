"""Run the traffic monitor, or any of the library's jobs over a folder of input tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from waytally.catalog import Jobs, jobs
from waytally.config import ConfigError, load_config
from waytally.service import compact_tables, run_monitor
from waytally.session import build_session
from waytally.sinks.cassandra import TABLE_DEFINITIONS


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run the `waytally` CLI with the jobs in `offered`, defaulting to the traffic jobs."""
    parser = _build_parser(offered or jobs())
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("waytally").setLevel(logging.INFO)
    try:
        options.command(options)
    except ConfigError as error:
        parser.error(str(error))


def _build_parser(offered: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waytally", description=__doc__)
    parser.set_defaults(offered=offered)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    monitor_parser = add_command("monitor", _monitor)
    monitor_parser.add_argument("config", help="the settings file")
    monitor_parser.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop when all waiting records are handled",
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=sorted(offered), metavar="job", help="a name that `jobs` lists"
    )
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "settings",
        nargs="*",
        metavar="name=value",
        help="the job's own arguments, such as work_dir",
    )
    run_parser.add_argument(
        "--out",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="name=value",
        help="a setting of the Spark session",
    )

    add_command("jobs", _list_jobs)
    add_command("compact", _compact).add_argument("config", help="the settings file")
    add_command("cql", _print_definitions).add_argument("keyspace")
    return parser


def _monitor(options: argparse.Namespace) -> None:
    """Start the traffic monitor, or resume it from its checkpoint."""
    config = load_config(options.config)
    run_monitor(
        build_session(config.app_name, config.spark), config, options.until_caught_up
    )


def _run(options: argparse.Namespace) -> None:
    """Run one job."""
    job = options.offered[options.job]
    job_kwargs = _parse_job_arguments(job, options.settings)
    spark = build_session(
        f"waytally {options.job}",
        dict(setting.partition("=")[::2] for setting in options.conf),
    )
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=40)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs with their descriptions and job-specific arguments."""
    for name, job in sorted(options.offered.items()):
        defaults = (
            f"{parameter.name}={parameter.default}"
            for parameter in _get_job_parameters(job).values()
        )
        print(name, *defaults)
        print("   ", inspect.getdoc(job).splitlines()[0])


def _compact(options: argparse.Namespace) -> None:
    """Compact the Parquet tables of a stopped monitor, and list the folders that may then be deleted."""
    config = load_config(options.config)
    for folder in compact_tables(
        build_session(f"{config.app_name} compaction", config.spark), config.tables_dir
    ):
        print(folder)


def _print_definitions(options: argparse.Namespace) -> None:
    """Print the statements that create the traffic tables in Cassandra."""
    print(TABLE_DEFINITIONS.format(keyspace=options.keyspace), end="")


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_job_arguments(job: Callable, settings: Sequence[str]) -> dict[str, Any]:
    """Parse `name=value` pairs, leaving string parameters unchanged and decoding all others as JSON."""
    parameters = _get_job_parameters(job)
    job_kwargs = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in parameters:
            raise ConfigError(
                f"{job.__name__} takes {', '.join(parameters) or 'no arguments'}, not {name}"
            )
        try:
            job_kwargs[name] = (
                value
                if parameters[name].annotation.startswith("str")
                else json.loads(value)
            )
        except ValueError as error:
            raise ConfigError(
                f"{name} must be a number, true, false or a list, not {value!r}"
            ) from error
    return job_kwargs
