"""Command-line interface."""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from digitlens import models, plans, streaming
from digitlens.plans.analysis import AnalysisStores, analyse_downloads, export_verdicts
from digitlens.plans.full_report import build_full_report
from digitlens.plans.grading import grade_summary_csv
from digitlens.session import build_session
from digitlens.sources.feeds import HISTORY_START, read_history_files
from digitlens.sources.folders import SHARED_FOLDER_SETTING, validate_output_path
from digitlens.sources.stores import SINGLE_LINE_CSV_OPTIONS, Store, WriteFailed
from digitlens.sources.tables import SCHEMAS

Job = Callable[..., DataFrame]

# Option value parsers, keyed by the type of the job parameter's default.
_PARSERS = {
    int: int,
    float: float,
    str: str,
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
}


def find_jobs() -> dict[str, Job]:
    """Discover the built-in jobs listed in each job module's ``JOBS``, keyed by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, models, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def _verdicts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    validate_output_path(spark, args.input, args.output)
    options = {"inferSchema": "true"} if args.format == "csv" else {}
    if args.one_line_rows:
        options |= SINGLE_LINE_CSV_OPTIONS
    input_df = Store(args.input, args.format, options).read(spark)
    return export_verdicts(input_df, args.keys, args.measures, args.output)


def _grade(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return grade_summary_csv(
        spark, args.input, args.output, one_line_rows=args.one_line_rows
    )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.format == "csv":
        downloads = read_history_files(spark, args.downloads)
    else:
        downloads = Store(args.downloads, args.format).read(spark, SCHEMAS["downloads"])
    stores = AnalysisStores.under(
        args.output_dir, args.sink_format, dict(args.sink_option)
    )
    if args.report:
        result = build_full_report(downloads, args.symbols, stores, args.start)
    else:
        result = analyse_downloads(downloads, args.symbols, stores, args.start).results
    stores.status.read(spark).orderBy("status", "symbol").show(
        len(args.symbols), truncate=60
    )
    return result


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _add_job_command(
    subparsers: argparse._SubParsersAction, name: str, job: Job
) -> None:
    """Register a job as a subcommand, with an option for each parameter of a supported type."""
    description = inspect.getdoc(job)
    summary = description.partition("\n")[0].replace("%", "%%")
    job_parser = subparsers.add_parser(name, help=summary, description=description)
    job_parser.add_argument("data_dir", help="the folder that holds the input tables")
    job_parser.add_argument(
        "--output-dir", help="the folder for the result and any stored tables"
    )
    parameters = inspect.signature(job).parameters
    for parameter in parameters.values():
        option = f"--{parameter.name.replace('_', '-')}"
        if parse := _PARSERS.get(type(parameter.default)):
            job_parser.add_argument(
                option, type=parse, help=f"default: {parameter.default}"
            )
        elif parameter.annotation == "Collection[int]":
            job_parser.add_argument(option, type=int, nargs="+")

    def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        provided_args = {
            key: value for key, value in vars(args).items() if value is not None
        }
        result = job(
            spark,
            **{key: provided_args[key] for key in parameters if key in provided_args},
        )
        if args.output_dir is None:
            return result
        return Store(f"{args.output_dir}/{name}_result").publish(result)

    job_parser.set_defaults(run=run_job)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "digitlens", description="Test numbers against Benford's law."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--shared-dir", help=f"the working folder, if not {SHARED_FOLDER_SETTING}"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    verdicts = subparsers.add_parser(
        "verdicts", help="grade the numeric columns of any table"
    )
    verdicts.add_argument("input")
    verdicts.add_argument("output", help="the CSV folder for the verdicts")
    verdicts.add_argument("--format", default="parquet", help="the format of the input")
    verdicts.add_argument(
        "--keys", nargs="*", default=[], help="the columns that name a series"
    )
    verdicts.add_argument(
        "--measures", nargs="+", required=True, help="the columns to test"
    )
    verdicts.set_defaults(run=_verdicts)

    grade = subparsers.add_parser(
        "grade", help="turn a CSV of deviations into verdicts"
    )
    grade.add_argument("input", help="CSV with the columns label, dimension and mad")
    grade.add_argument("output", help="the CSV folder for the verdicts")
    grade.set_defaults(run=_grade)

    for command in (verdicts, grade):
        help_text = "no CSV cell spans lines, so many tasks can read one large file"
        command.add_argument("--one-line-rows", action="store_true", help=help_text)

    analyse = subparsers.add_parser(
        "analyse", help="go from downloaded histories to stored results"
    )
    analyse.add_argument(
        "downloads", help="a folder of SYMBOL.csv files, or a downloads table"
    )
    analyse.add_argument("output_dir")
    analyse.add_argument(
        "--format", default="csv", help="csv for files, else that of the table"
    )
    analyse.add_argument("--symbols", nargs="+", required=True)
    analyse.add_argument("--start", type=dt.date.fromisoformat, default=HISTORY_START)
    analyse.add_argument(
        "--report",
        action="store_true",
        help="also store bands, pages, summaries and verdicts",
    )
    analyse.add_argument(
        "--sink-format", help="the Spark format in which to store the tables"
    )
    analyse.add_argument(
        "--sink-option",
        type=_key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of that format, in which {table} stands for a table's name",
    )
    analyse.set_defaults(run=_analyse)

    run = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of tables"
    )
    job_subparsers = run.add_subparsers(required=True, metavar="job")
    for name, job in sorted(find_jobs().items()):
        _add_job_command(job_subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("digitlens").setLevel(logging.INFO)
    spark_conf = {SHARED_FOLDER_SETTING: args.shared_dir} if args.shared_dir else {}
    try:
        args.run(build_session(args.master, spark_conf), args).show(
            args.show, truncate=False
        )
    except (AnalysisException, ValueError, WriteFailed) as error:
        print(f"digitlens: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0
