"""Extract stage: ingest source workbooks into the raw layer.

Workbooks are decoded once. The raw layer stores their rows as Parquet, partitioned by table,
alongside a routing report that records which sheets are used and which workbooks were skipped.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    posexplode,
    sort_array,
    struct,
    when,
)

from starforge.functions.text import strip
from starforge.operators.joins import skew_join
from starforge.operators.tidy import apply_schema
from starforge.schemas import INT, LONG, RAW_SCHEMAS, ROW_ID, TEXT, make_schema
from starforge.session import clone_session, small_frame, started_concurrently
from starforge.sinks.files import get_overwrite_writer, write_csv, write_parquet
from starforge.sinks.sheet_csv import (
    get_cell_by_header,
    read_sheet_cells,
    write_raw_csv_tables,
)
from starforge.sources.csv_files import create_string_reader
from starforge.sources.headers import deduplicate_column_names, match_headers
from starforge.sources.tables import LazyTables, Tables
from starforge.sources.workbooks import DECODED_SCHEMA, decode_workbooks, is_data_row
from starforge.storage import exists, stage

logger = logging.getLogger(__name__)

OUTCOME_USED = "used"
OUTCOME_REPLACED = "replaced"
SHEET_KEY = ["workbook_id", "sheet_no"]

ROUTING_SCHEMA = make_schema(
    workbook_id=LONG,
    sheet_no=INT,
    folder=TEXT,
    sheet_name=TEXT,
    table_name=TEXT,
    data_rows=LONG,
    outcome=TEXT,
)

# Partitions of the stored sheets, in addition to one per declared table.
_ENTRIES = "entries"
_UNDECLARED = "undeclared"


def route_sheets(entries: DataFrame) -> DataFrame:
    """Assign a routing outcome to each metadata entry from ``decode_workbooks``.

    Within each folder, the latest sheet for a table is ``used`` and earlier ones are
    ``replaced``. A workbook that produced no sheets is ``missing`` or ``unreadable``.
    """
    table_key = ["folder", "table_name"]
    sheet_order = struct(*SHEET_KEY)
    latest = entries.groupBy(*table_key).agg(F.max(sheet_order).alias("latest"))
    outcome = coalesce(
        "problem",
        when(sheet_order == col("latest"), OUTCOME_USED).otherwise(OUTCOME_REPLACED),
    )
    routed = skew_join(entries, latest, table_key, "left").withColumn(
        "outcome", outcome
    )
    return routed.select(*ROUTING_SCHEMA.names)


@dataclass(frozen=True)
class CsvTable:
    """A raw table exported as CSV with a header row."""

    name: str
    headers: list[str]
    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the exported files with all columns as strings."""
        return create_string_reader(spark, deduplicate_column_names(self.headers)).load(
            self.path
        )


@dataclass(frozen=True)
class CsvExport:
    """Result of a CSV export: the declared tables, plus the headers and path of undeclared ones."""

    declared: list[CsvTable]
    other_headers: DataFrame
    other_path: str

    def other_cells(self) -> DataFrame:
        """Read every cell from the exported files of the undeclared tables."""
        return read_sheet_cells(self.other_headers, self.other_path)


@dataclass(frozen=True)
class RawLayer:
    """Extracted sheets stored under ``folder``."""

    spark: SparkSession
    folder: str

    def extract(self, workbooks: DataFrame) -> None:
        """Decode the workbooks and overwrite the layer, skipping missing or unreadable ones."""
        self.store(decode_workbooks(workbooks))

    def store(self, decoded: DataFrame) -> None:
        """Route and write the output of ``decode_workbooks``, overwriting the layer."""
        table = col("table_name")
        section = (
            when(~is_data_row(), _ENTRIES)
            .when(table.isin(*RAW_SCHEMAS), table)
            .otherwise(_UNDECLARED)
        )
        writer = get_overwrite_writer(
            decoded.withColumn("section", section), f"{self.folder}/sheets"
        )
        writer.save(format="parquet", partitionBy="section")
        observation = Observation()
        skipped_metric = count_if(
            ~col("outcome").isin(OUTCOME_USED, OUTCOME_REPLACED)
        ).alias("skipped")
        routing = route_sheets(self._section(_ENTRIES)).observe(
            observation, skipped_metric
        )
        write_parquet(routing, f"{self.folder}/routing")
        if skipped_count := observation.get["skipped"]:
            logger.warning(
                "Skipped %d missing or unreadable workbooks; see %s/routing",
                skipped_count,
                self.folder,
            )

    def routing(self) -> DataFrame:
        """Read the stored routing report produced by ``route_sheets``."""
        return self.spark.read.schema(ROUTING_SCHEMA).parquet(f"{self.folder}/routing")

    def skipped(self) -> DataFrame:
        """Return the workbooks that produced no sheets, with the ``problem`` and its ``cause``."""
        failed = self._section(_ENTRIES).dropna(subset="problem")
        return failed.select("workbook_id", "folder", "problem", "cause")

    def tables(self) -> Tables:
        """Return the declared raw tables: typed columns first, then undeclared ones as strings.

        File order is defined by workbook ingestion order, then by row number within the sheet.
        """
        if not exists(self.spark, self.folder):
            raise FileNotFoundError(
                f"No workbooks have been extracted to {self.folder}."
            )
        headers_by_table = dict(self._headers(declared=True).collect())

        def read_table(name: str) -> DataFrame:
            schema = RAW_SCHEMAS[name]
            expected_headers = [column for column in schema.names if column != ROW_ID]
            headers_by_column = match_headers(
                name, schema, headers_by_table.get(name, expected_headers)
            )
            columns = [
                (
                    _file_sort_key()
                    if column == ROW_ID
                    else get_cell_by_header(headers)
                ).alias(column)
                for column, headers in headers_by_column.items()
            ]
            return apply_schema(self._rows(name).select(*columns), schema)

        return LazyTables(RAW_SCHEMAS, read_table)

    def export_csv(self, folder: str) -> CsvExport:
        """Export each table that has a source sheet as ``<table>_raw``, with values unchanged.

        Part files preserve row order for order-sensitive tables. Sheets with undeclared names,
        which are unbounded in number, are written as partitions of ``other_sheets``.
        """
        tables = [
            CsvTable(name, headers, f"{folder}/{name}_raw")
            for name, headers in self._headers(declared=True).collect()
        ]
        other_path = f"{folder}/other_sheets"
        with started_concurrently(self.spark, self._export, tables) as futures:
            other_headers = stage(self._headers(declared=False), "headers")
            write_raw_csv_tables(self._rows(_UNDECLARED), other_headers, other_path)
            for future in futures:
                future.result()
        return CsvExport(tables, other_headers, other_path)

    def _export(self, table: CsvTable) -> None:
        spark = self.spark
        if deduplicate_column_names(table.headers) != table.headers:
            spark = clone_session(spark, {"spark.sql.caseSensitive": "true"})
        rows = RawLayer(spark, self.folder)._rows(table.name)
        if ROW_ID in RAW_SCHEMAS[table.name].names:
            rows = rows.orderBy("workbook_id", "row_no")
        columns = [
            get_cell_by_header([header]).alias(header) for header in table.headers
        ]
        write_csv(rows.select(*columns), table.path)

    def _section(self, section: str) -> DataFrame:
        path = f"{self.folder}/sheets/section={section}"
        if not exists(self.spark, path):
            return small_frame(self.spark, [], DECODED_SCHEMA)
        return self.spark.read.schema(DECODED_SCHEMA).parquet(path)

    def _rows(self, section: str) -> DataFrame:
        replaced = self.routing().filter(col("outcome") == OUTCOME_REPLACED)
        return self._section(section).join(replaced, SHEET_KEY, "anti")

    def _headers(self, declared: bool) -> DataFrame:
        """Return one row per table with the merged ``headers`` of its sheets, in column order."""
        sorted_headers = sort_array(collect_list(struct("position", "header")))
        return (
            self._rows(_ENTRIES)
            .filter(col("table_name").isin(*RAW_SCHEMAS) == declared)
            .select(
                "table_name", posexplode("column_names").alias("position", "header")
            )
            .filter(strip("header") != "")
            .groupBy("table_name", "header")
            .agg(F.min("position").alias("position"))
            .groupBy("table_name")
            .agg(sorted_headers["header"].alias("headers"))
        )


def _file_sort_key() -> Column:
    return struct("workbook_id", "row_no")
