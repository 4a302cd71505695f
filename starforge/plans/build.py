"""End-to-end warehouse build that can resume from its persisted output after any interruption."""

from itertools import takewhile
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.clean import (
    export_clean_layer,
    read_clean_layer,
    store_clean_layer,
    write_clean_layer,
)
from starforge.plans.extract import RawLayer
from starforge.plans.progress import ProgressTracker
from starforge.plans.publish import export_star, load_star_table, read_warehouse_tables
from starforge.plans.star import read_star, write_star
from starforge.schemas import DIMENSIONS, FACT_TABLE, STAR_SCHEMAS
from starforge.session import started_concurrently
from starforge.sinks.catalog import Warehouse
from starforge.sources.tables import Tables

DEFAULT_NAMESPACE = "academics"


class WarehouseBuild:
    """Orchestrates the four build stages, storing their layers under ``folder``.

    Each stage reads the persisted output of the previous stage and overwrites its own, so any
    stage can be run independently or rerun without loading data twice.
    """

    def __init__(
        self, spark: SparkSession, folder: str, warehouse: Warehouse | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.warehouse = warehouse or Warehouse(
            DEFAULT_NAMESPACE, f"{folder}/warehouse"
        )
        self.progress = ProgressTracker(spark, folder, self.warehouse.location)
        self._raw_layer = RawLayer(spark, f"{folder}/raw")

    def run(self, workbooks: DataFrame) -> Tables:
        """Extract, clean, transform and load a batch of workbooks, and return the loaded tables."""
        self.extract(workbooks)
        return self.resume()

    def resume(self) -> Tables:
        """Run the remaining stages and return the loaded tables."""
        if not self.progress.finished("clean"):
            self.clean()
        if not self.progress.finished("transform"):
            self.transform()
        self.load()
        return read_warehouse_tables(self.spark, self.warehouse)

    def extract(self, workbooks: DataFrame) -> None:
        """Decode the workbooks into the raw layer."""
        with self.progress.running("extract", starts_build=True):
            self._raw_layer.extract(workbooks)

    def clean(self, raw: Tables | None = None) -> None:
        """Clean the stored raw layer, or start a new build from the given raw tables."""
        tables = self.raw_tables() if raw is None else raw
        with self.progress.running("clean", starts_build=raw is not None):
            write_clean_layer(self.spark, tables, f"{self.folder}/clean")

    def adopt_clean(self, clean: Tables) -> None:
        """Start a new build from externally cleaned tables, storing them unchanged."""
        with self.progress.running("clean", starts_build=True):
            store_clean_layer(self.spark, clean, f"{self.folder}/clean")

    def transform(self) -> None:
        """Build the star layer from the stored clean layer."""
        with self.progress.running("transform"):
            write_star(self.spark, self.clean_tables(), f"{self.folder}/star")

    def load(self, stop_before: str | None = None) -> None:
        """Load the pending star schema tables, up to but excluding ``stop_before``."""
        export_dir = f"{self.folder}/export"
        if not self.progress.finished("export"):
            with self.progress.running("export"):
                export_star(self.spark, self.star_tables(), export_dir)

        def load_table(table: str) -> None:
            load_star_table(self.spark, table, export_dir, self.warehouse, "replace")

        requested = takewhile(lambda table: table != stop_before, STAR_SCHEMAS)
        pending = [table for table in requested if not self.progress.finished(table)]
        for group in (DIMENSIONS, [FACT_TABLE]):
            tables = [table for table in group if table in pending]
            with started_concurrently(self.spark, load_table, tables) as futures:
                for table, future in zip(tables, futures, strict=True):
                    with self.progress.running(table):
                        future.result()

    def raw_tables(self) -> Tables:
        """Return the raw layer tables. Requires a completed extract stage."""
        self.progress.require("extract")
        return self._raw_layer.tables()

    def clean_tables(self) -> Tables:
        """Return the clean layer tables. Requires a completed clean stage."""
        self.progress.require("clean")
        return read_clean_layer(self.spark, f"{self.folder}/clean")

    def star_tables(self) -> Tables:
        """Return the star layer tables. Requires a completed transform stage."""
        self.progress.require("transform")
        return read_star(self.spark, f"{self.folder}/star")

    def export_csv(self, layer: Literal["raw", "clean", "star"], target: str) -> None:
        """Export each table of a completed layer as CSV with a header row."""
        if layer == "raw":
            self.progress.require("extract")
            self._raw_layer.export_csv(target)
        elif layer == "clean":
            self.progress.require("clean")
            export_clean_layer(self.spark, f"{self.folder}/clean", target)
        else:
            export_star(self.spark, self.star_tables(), target)
