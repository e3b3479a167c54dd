"""Command-line entry point: ``python -m tallyhouse <job> --help``.

Each public function in a job module that takes ``spark`` first becomes a subcommand, with its other parameters as
options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime
from types import ModuleType, UnionType

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans import (
    discrepancies,
    idempotency,
    index_audit,
    intake,
    lifecycle,
    load_tests,
    matching,
    nightly,
    order_audits,
    order_table,
    predictions,
    reconciliation,
    ref_index,
    service_health,
    sketches,
    statements,
    validation,
)
from tallyhouse.streaming import requests, settlement, totals

JOB_MODULES = [
    validation,
    intake,
    idempotency,
    order_table,
    order_audits,
    lifecycle,
    statements,
    reconciliation,
    ref_index,
    index_audit,
    discrepancies,
    matching,
    nightly,
    load_tests,
    service_health,
    sketches,
    predictions,
    requests,
    settlement,
    totals,
]

# Job results do not depend on these defaults, and any config passed to spark-submit overrides them.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, using its type annotation to parse the value."""
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = parameter.annotation
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return

    if isinstance(arg_type, UnionType):
        arg_type = typing.get_args(arg_type)[0]
    is_sequence = typing.get_origin(arg_type) is Sequence
    if is_sequence:
        arg_type = typing.get_args(arg_type)[0]

    required = parameter.default is parameter.empty
    default = None if required else parameter.default
    parser.add_argument(
        flag,
        type=arg_type.fromisoformat if arg_type in (date, datetime) else arg_type,
        nargs="*" if is_sequence else None,
        required=required,
        default=default,
        help="default: %(default)s" if default else None,
    )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build one subcommand per job. ``@file`` reads arguments from a file, which keeps secrets off the command line."""
    parser = argparse.ArgumentParser(prog="tallyhouse", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for module in modules:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(job).parameters.values())
            is_public = inspect.getmodule(job) is module and not name.startswith("_")
            if not is_public or not parameters or parameters[0].name != "spark":
                continue
            description = inspect.getdoc(job)
            command = subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            command.set_defaults(job=job, save_to=None)
            for parameter in parameters[1:]:
                add_option(command, parameter)
            if inspect.signature(job).return_annotation is DataFrame:
                command.add_argument(
                    "--save-to",
                    help="a new folder for the whole result; without it, rows are shown",
                )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job to completion, then save or show its result, if any."""
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name not in ("job", "save_to")
    }
    result = args.job(spark, **job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.save_to:
        result.write.parquet(args.save_to)
    elif result is not None:
        result.show(truncate=False)


def main(modules: Sequence[ModuleType] = JOB_MODULES) -> None:
    args = build_parser(modules).parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    conf = SparkConf().setAppName(f"tallyhouse {args.job.__name__}")
    for name, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(name, value)
    with SparkSession.builder.config(conf=conf).getOrCreate() as spark:
        run_job(spark, args)


if __name__ == "__main__":
    main()
