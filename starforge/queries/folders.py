"""Resolve job inputs and output paths. Measures, audits and reports read declared columns only."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from starforge.plans.build import WarehouseBuild
from starforge.plans.clean import build_clean_views
from starforge.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from starforge.session import run_concurrently
from starforge.sources.tables import Tables, select_declared_columns, raw_tables
from starforge.storage import generate_temp_path


def load_raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Load the raw tables from a data directory or the raw layer of a warehouse build."""
    build = WarehouseBuild(spark, data_dir)
    return (
        build.raw_tables() if build.progress.started() else raw_tables(spark, data_dir)
    )


def load_declared_raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Load the raw tables, selecting only the columns declared in their schemas."""
    return select_declared_columns(load_raw_tables(spark, data_dir), RAW_SCHEMAS)


def load_clean_tables(
    spark: SparkSession, data_dir: str, preload: Iterable[str] = ()
) -> Tables:
    """Load the clean layer of a warehouse build, or clean a data directory's tables on read.

    Tables named in ``preload`` are loaded concurrently; the rest load lazily on first access.
    """
    build = WarehouseBuild(spark, data_dir)
    if build.progress.started():
        tables = select_declared_columns(build.clean_tables(), CLEAN_SCHEMAS)
    else:
        tables = build_clean_views(raw_tables(spark, data_dir))
    run_concurrently(spark, tables.get, preload)
    return tables


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new temporary path in shared storage."""
    return out_dir or generate_temp_path(spark, "output")
