"""Command-line interface: one subcommand per job, with the job's keyword options as flags."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

import cartwright
from cartwright.plans.layouts.upkeep import compact_table
from cartwright.session import build_session
from cartwright.sources.parquet import write_parquet
from cartwright.sources.readers import register_views
from cartwright.sources.scratch import temporary_steps

Jobs = Mapping[str, Callable[..., DataFrame]]


def sql(spark: SparkSession, data_dir: str, *, query: str = "SHOW VIEWS") -> DataFrame:
    """Run a Spark SQL statement with every table in the data directory registered as a view."""
    register_views(spark, data_dir)
    return spark.sql(query)


COMMANDS = {name: getattr(cartwright, name) for name in cartwright.__all__}
COMMANDS |= {"compact_table": compact_table, "sql": sql}


def build_parser(jobs: Jobs = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "cartwright", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="a folder of Parquet exports, or a warehouse"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                subparser.add_argument(
                    "--" + param.name.replace("_", "-"),
                    default=param.default,
                    required=param.default is param.empty,
                    help=(
                        None
                        if param.default in (None, param.empty)
                        else "default: %(default)s"
                    ),
                    **_argparse_type_kwargs(param.annotation),
                )
    return parser


def _argparse_type_kwargs(annotation: Any) -> dict[str, Any]:
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    return {"type": json.loads if get_origin(annotation) is Mapping else annotation}


def main(argv: Sequence[str] | None = None, jobs: Jobs = COMMANDS) -> None:
    """Run one job, write its result or print the first rows, and clean up intermediate data."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    spark = build_session()
    with temporary_steps(spark):
        result = jobs[job_name](spark, options.pop("data_dir"), **options)
        if output_path:
            write_parquet(result, output_path)
        else:
            result.show(num_rows, truncate=False)
