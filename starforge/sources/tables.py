"""Readers for a folder of Parquet tables, each named ``<table>.parquet``."""

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.schemas import SOURCE_FILE_SCHEMAS, RAW_SCHEMAS, AUXILIARY_TABLES
from starforge.sources.csv_lines import read_records
from starforge.sources.headers import warn_missing_columns

Tables = Mapping[str, DataFrame]


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that loads each table on first access, so a job reads only the tables it needs."""

    def __init__(self, names: Iterable[str], load_table: Callable[[str], DataFrame]):
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_table = load_table

    def __getitem__(self, name: str) -> DataFrame:
        if self._tables[name] is None:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def select_declared_columns(
    tables: Tables, schemas: Mapping[str, StructType]
) -> Tables:
    """Project each table to the columns declared in its schema."""
    return LazyTables(tables, lambda name: tables[name].select(*schemas[name].names))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    schema = (RAW_SCHEMAS | SOURCE_FILE_SCHEMAS)[name]
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def raw_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_SCHEMAS
) -> Tables:
    """Return the raw tables in ``data_dir``, loaded lazily.

    The star schema's source tables are read from Parquet, with undeclared columns after the
    declared ones. Auxiliary tables are parsed from the CSV lines in ``extract_lines``.
    """

    def load_table(name: str) -> DataFrame:
        if name not in AUXILIARY_TABLES:
            return _read_all_columns(spark, data_dir, name)
        lines_df = read_table(spark, data_dir, "extract_lines")
        return read_records(lines_df, f"{name}_raw.csv", RAW_SCHEMAS[name]).drop(
            "line_id"
        )

    return LazyTables(names, load_table)


def _read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    declared_schema = RAW_SCHEMAS[name]
    source_df = spark.read.parquet(path)
    if source_df.schema == declared_schema:
        return source_df
    source_fields = {field.name.lower(): field for field in source_df.schema}
    warn_missing_columns(
        name,
        [column for column in declared_schema.names if column not in source_fields],
    )
    extra_fields = [
        field
        for column, field in source_fields.items()
        if column not in declared_schema.names
    ]
    return spark.read.schema(StructType([*declared_schema, *extra_fields])).parquet(
        path
    )
