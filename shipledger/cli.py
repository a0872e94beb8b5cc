"""Run any job from the command line. A job's keyword-only parameters become its command-line options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from typing import Any

from pyspark.sql import SparkSession

from shipledger.jobs import Job, discover_jobs
from shipledger.session import build_session
from shipledger.sources.tables import CATALOG, Source
from shipledger.sources.warehouse import Warehouse
from shipledger.streaming.runner import Pace

_WAREHOUSE_SOURCE = "warehouse"


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# Keyed by the parameter's type annotation. Options of any other type are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "Decimal": {"type": Decimal},
    "date": {"type": date.fromisoformat},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[datetime]": {"type": _parse_timestamp, "nargs": "*"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shipledger", description="Supplier revenue and delivery analytics."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=job_doc.splitlines()[0], description=job_doc
            ),
            job,
        )
    compact_parser = subparsers.add_parser("compact", help=inspect.getdoc(_compact))
    compact_parser.set_defaults(command=_compact)
    _add_target_arguments(compact_parser)
    return parser


def _add_target_arguments(
    parser: argparse.ArgumentParser, required: bool = True
) -> None:
    parser.add_argument(
        "--target", required=required, help="the root folder of the warehouse"
    )
    parser.add_argument(
        "--schema-prefix",
        default="",
        help="put before each layer's name in the catalog",
    )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    formats = ["parquet", "orc", CATALOG]
    if parameters["source"].annotation == "FactSource":
        formats.append(_WAREHOUSE_SOURCE)
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument(
        "--source", required=True, help="the folder or catalog namespace to read"
    )
    parser.add_argument(
        "--format", choices=formats, default=Source.format, help="default: %(default)s"
    )
    parser.add_argument(
        "--prefix",
        default=Source.prefix,
        help="of the five table names; default: %(default)s",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else its first rows are shown",
    )
    if "target" in parameters:
        _add_target_arguments(
            parser, required=parameters["target"].annotation == "Target"
        )
    for name, parameter in parameters.items():
        if name == "pace":
            parser.add_argument(
                "--batches",
                type=int,
                default=Pace.batches,
                help="to cut the waiting files into",
            )
            parser.add_argument(
                "--max-files", type=int, default=Pace.max_files, help="per batch"
            )
            parser.add_argument(
                "--interval",
                help="keep looking for files this often, such as '1 minute'",
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **argparse_kwargs,
            )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the subcommand selected by the parsed ``options``."""
    options.command(spark, options)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the directories appended by streaming jobs and print the directories that are no longer used."""
    warehouse = Warehouse(spark, options.target, schema_prefix=options.schema_prefix)
    for table_name in warehouse.names():
        warehouse.compact(table_name)
        for directory in warehouse.unused_folders(table_name):
            print(directory)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    parameters = inspect.signature(options.job).parameters
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    if options.format == _WAREHOUSE_SOURCE:
        job_kwargs["source"] = Warehouse(spark, options.source)
    else:
        job_kwargs["source"] = Source(options.source, options.format, options.prefix)
    if job_kwargs.get("target"):
        job_kwargs["target"] = Warehouse(
            spark, options.target, schema_prefix=options.schema_prefix
        )
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(options.batches, options.max_files, options.interval)

    result_df = options.job(spark, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(50, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shipledger").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, options)
