"""Load stage: export the star schema to CSV and load it into queryable warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starforge.functions.nulls import fill_null
from starforge.operators.tidy import apply_schema
from starforge.schemas import (
    DIMENSIONS,
    FACT_TABLE,
    INT,
    LONG,
    STAR_SCHEMAS,
    TEXT,
    make_schema,
)
from starforge.session import run_concurrently, small_frame
from starforge.sinks.catalog import Warehouse
from starforge.sinks.files import write_csv
from starforge.sinks.jdbc import JdbcWarehouse
from starforge.sinks.tolerant import validate_files, load_validated_records
from starforge.sources.csv_files import create_string_reader
from starforge.sources.tables import LazyTables, Tables

LOAD_MODES = ("append", "replace")

# Placeholder written to the fact export when either of these two measures is null.
UNRECORDED = "Data Unrecorded"
_NOTE_COLUMNS = {
    "attendance_rate": "attendance_note",
    "feedback_deviation": "feedback_note",
}


def export_fact(fact: DataFrame, path: str) -> None:
    """Write the fact as CSV with a header, using ``UNRECORDED`` for null rates and deviations."""
    filled_measures = {
        name: fill_null(col(name).cast("string"), UNRECORDED) for name in _NOTE_COLUMNS
    }
    write_csv(fact.withColumns(filled_measures), path)


def read_fact_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact export and apply its schema, moving null placeholders to note columns."""
    raw_df = create_string_reader(spark, STAR_SCHEMAS[FACT_TABLE].names).load(path)
    note_exprs = {
        note_col: when(col(measure_col) == UNRECORDED, col(measure_col))
        for measure_col, note_col in _NOTE_COLUMNS.items()
    }
    return apply_schema(raw_df.withColumns(note_exprs), STAR_SCHEMAS[FACT_TABLE])


def export_star(spark: SparkSession, star: Tables, folder: str) -> None:
    """Write each star table's declared columns to its own subfolder as CSV with a header."""
    run_concurrently(spark, lambda name: _export_table(star, name, folder), star)


def load_star_table(
    spark: SparkSession, name: str, export_folder: str, warehouse: Warehouse, mode: str
) -> DataFrame:
    """Load one exported table, creating the target if needed, and return the rejected rows.

    ``mode`` has no default because keys restart at 1 in every build, so appending duplicates them.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"The load mode must be one of {LOAD_MODES}, not {mode!r}.")
    target_table = warehouse.ensure_table(spark, name, STAR_SCHEMAS[name])
    target_schema = spark.table(target_table).schema
    # Columns are matched by position, so an existing table may use different column names.
    column_pairs = zip(STAR_SCHEMAS[name].names, target_schema.names, strict=False)
    null_markers = {
        target_col: UNRECORDED
        for source_col, target_col in column_pairs
        if source_col in _NOTE_COLUMNS
    }
    validated_records = validate_files(
        spark, f"{export_folder}/{name}", target_schema, null_markers
    )
    return load_validated_records(
        validated_records,
        target_table,
        warehouse.rejects_path(name),
        replace=mode == "replace",
    )


def publish_star(
    spark: SparkSession,
    star: Tables,
    export_folder: str,
    warehouse: Warehouse,
    mode: str,
) -> Tables:
    """Export and load the star schema, dimensions first, and return each table's rejected rows."""
    load_table = partial(
        load_star_table, spark, export_folder=export_folder, warehouse=warehouse
    )

    def export_and_load_if_dimension(name: str) -> DataFrame | None:
        _export_table(star, name, export_folder)
        return load_table(name, mode=mode) if name in DIMENSIONS else None

    # Load the dimensions while the fact table is still being built.
    rejects = dict(
        zip(
            STAR_SCHEMAS,
            run_concurrently(spark, export_and_load_if_dimension, STAR_SCHEMAS),
            strict=True,
        )
    )
    return rejects | {FACT_TABLE: load_table(FACT_TABLE, mode=mode)}


def append_to_external(
    spark: SparkSession, star: Tables, warehouse: JdbcWarehouse, rejects_folder: str
) -> DataFrame:
    """Append the star schema to existing tables in an external warehouse, dimensions first.

    Rejected rows are written to ``rejects_folder``. Returns loaded and rejected counts per table.
    """
    counts = []
    for load_order, name in enumerate(STAR_SCHEMAS, 1):
        loaded_count, rejected_df = warehouse.append(
            star[name], name, f"{rejects_folder}/{name}"
        )
        counts.append((name, load_order, loaded_count, rejected_df.count()))
    schema = make_schema(
        table_name=TEXT, load_order=INT, loaded_rows=LONG, refused_rows=LONG
    )
    return small_frame(spark, counts, schema)


def read_warehouse_tables(spark: SparkSession, warehouse: Warehouse) -> Tables:
    """Return a warehouse's star tables, registering them in the session catalog if needed."""
    return LazyTables(
        STAR_SCHEMAS,
        lambda name: warehouse.loaded_table(spark, name, STAR_SCHEMAS[name]),
    )


def _export_table(star: Tables, name: str, folder: str) -> None:
    write_fn = export_fact if name == FACT_TABLE else write_csv
    write_fn(star[name].select(*STAR_SCHEMAS[name].names), f"{folder}/{name}")
