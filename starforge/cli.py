"""Build the warehouse, stage by stage or end to end, and run individual jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.build import DEFAULT_NAMESPACE, WarehouseBuild
from starforge.plans.progress import StageNotReady
from starforge.plans.publish import append_to_external
from starforge.queries import (
    audits,
    cleaning,
    ingest,
    loading,
    models,
    reports,
    star,
    streams,
)
from starforge.session import start_session
from starforge.sinks.catalog import Warehouse
from starforge.sinks.files import write_csv, write_parquet
from starforge.sinks.jdbc import JdbcWarehouse
from starforge.sources.csv_files import read_clean_csv_tables, read_raw_csv_tables
from starforge.sources.tables import raw_tables
from starforge.sources.workbooks import read_workbook_files, read_workbook_folder
from starforge.storage import exists

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (ingest, cleaning, star, loading, audits, reports, models, streams)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starforge").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        StageNotReady,
        FileExistsError,
        FileNotFoundError,
        argparse.ArgumentTypeError,
    ) as error:
        parser.exit(1, f"starforge: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_build_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("folder", help="where the build keeps its layers")
        subparser.add_argument(
            "--namespace", default=DEFAULT_NAMESPACE, help="to load into"
        )
        return subparser

    for workbook_parser in (
        add_build_command("etl", _etl),
        add_build_command("extract", _extract),
    ):
        source_group = workbook_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--workbooks", nargs="+", help="XLSX files, in order of delivery"
        )
        source_group.add_argument("--inbox", help="a folder to search for XLSX files")
    clean_parser = add_build_command("clean", _clean)
    clean_parser.add_argument(
        "--split", action="store_true", help="split CSV files: no value spans lines"
    )
    source_group = clean_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--raw-csv", help="start from a folder of <table>_raw.csv files"
    )
    source_group.add_argument("--data", help="start from a folder of Parquet tables")
    transform_parser = add_build_command("transform", _transform)
    transform_parser.add_argument(
        "--clean-csv", help="start from a folder of <table>_clean.csv files"
    )
    add_build_command("load", _load).add_argument(
        "--jdbc", type=Path, help="JSON settings of a SQL warehouse"
    )
    add_build_command("resume", _resume)
    add_build_command("status", _status)
    export_parser = add_build_command("export-csv", _export_csv)
    export_parser.add_argument("layer", choices=("raw", "clean", "star"))
    export_parser.add_argument("target", help="the folder to write to")

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "data", help="a folder of Parquet tables, or that of a build"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", dest="settings"
    )
    run_parser.add_argument(
        "--save", help="a new folder for the result; else its first rows are shown"
    )
    run_parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return parser


def _etl(options: argparse.Namespace) -> None:
    """Extract, clean, transform and load workbooks."""
    build = _create_build(options)
    build.run(_read_workbooks(build.spark, options))


def _extract(options: argparse.Namespace) -> None:
    """Extract workbooks into the raw layer."""
    build = _create_build(options)
    build.extract(_read_workbooks(build.spark, options))


def _clean(options: argparse.Namespace) -> None:
    """Clean the raw layer, or external raw CSV or Parquet tables."""
    build = _create_build(options)
    if options.raw_csv:
        build.clean(
            read_raw_csv_tables(
                build.spark, options.raw_csv, multiline=not options.split
            )
        )
    elif options.data:
        build.clean(raw_tables(build.spark, options.data))
    else:
        build.clean()


def _transform(options: argparse.Namespace) -> None:
    """Build the star layer from the clean layer, or from clean CSV files."""
    build = _create_build(options)
    if options.clean_csv:
        build.adopt_clean(read_clean_csv_tables(build.spark, options.clean_csv))
    build.transform()


def _load(options: argparse.Namespace) -> None:
    """Load the star layer into catalog tables, or append it to a SQL warehouse."""
    build = _create_build(options)
    if options.jdbc:
        warehouse = JdbcWarehouse(**json.loads(options.jdbc.read_text()))
        rejected_path = f"{build.folder}/refused"
        append_to_external(
            build.spark, build.star_tables(), warehouse, rejected_path
        ).show()
    else:
        build.load()


def _resume(options: argparse.Namespace) -> None:
    """Resume an interrupted build."""
    _create_build(options).resume()


def _status(options: argparse.Namespace) -> None:
    """Print the first incomplete step of a build."""
    print(_create_build(options).progress.next_step())


def _export_csv(options: argparse.Namespace) -> None:
    """Export the tables of a completed layer as CSV files with headers."""
    _create_build(options).export_csv(options.layer, options.target)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to the 'run' command."""
    for name, job in JOBS.items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run one job on a folder of Parquet tables, or on the layers of a build."""
    job = JOBS[options.job]
    job_kwargs = dict(_parse_job_argument(job, setting) for setting in options.settings)
    spark = start_session()
    if options.save and exists(spark, options.save):
        raise FileExistsError(f"{options.save} exists already.")
    result_df = job(spark, options.data, **job_kwargs)
    if options.save:
        (write_csv if options.format == "csv" else write_parquet)(
            result_df, options.save
        )
    else:
        result_df.show(truncate=40)


def _parse_job_argument(
    job: Callable[..., DataFrame], setting: str
) -> tuple[str, object]:
    name, _, raw_value = setting.partition("=")
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise argparse.ArgumentTypeError(f"{job.__name__} has no setting {name!r}")
    return name, (
        raw_value if parameter.default is None else type(parameter.default)(raw_value)
    )


def _create_build(options: argparse.Namespace) -> WarehouseBuild:
    warehouse = Warehouse(options.namespace, f"{options.folder}/warehouse")
    return WarehouseBuild(start_session(), options.folder, warehouse)


def _read_workbooks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.inbox:
        return read_workbook_folder(spark, options.inbox)
    return read_workbook_files(spark, options.workbooks)
