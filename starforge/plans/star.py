"""Transform stage: build and persist the star schema from the clean layer."""

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.dimensions import build_dimension
from starforge.plans.fact import build_counted_fact, expand_fact_with_ids
from starforge.schemas import FACT_TABLE, STAR_SCHEMAS
from starforge.session import run_concurrently
from starforge.sinks.files import write_parquet
from starforge.sources.tables import LazyTables, Tables


def star_tables(clean_tables: Tables) -> Tables:
    """Return the five dimensions and the fact, built lazily. Accessing the fact runs its joins."""

    def build_table(name: str) -> DataFrame:
        return (
            expand_fact_with_ids(build_counted_fact(clean_tables))
            if name == FACT_TABLE
            else build_dimension(clean_tables, name)
        )

    return LazyTables(STAR_SCHEMAS, build_table)


def write_star(spark: SparkSession, clean_tables: Tables, folder: str) -> Tables:
    """Build the six tables concurrently, write each to its own subfolder and read them back."""
    star = star_tables(clean_tables)

    def write_table(name: str) -> DataFrame:
        return write_parquet(star[name], f"{folder}/{name}")

    return dict(zip(star, run_concurrently(spark, write_table, star), strict=True))


def read_star(spark: SparkSession, folder: str) -> Tables:
    """Read a stored star schema, including any undeclared dimension columns."""
    return LazyTables(STAR_SCHEMAS, lambda name: spark.read.parquet(f"{folder}/{name}"))
