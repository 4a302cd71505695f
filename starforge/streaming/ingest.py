"""Streaming ingestion of workbooks and CSV lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from starforge.functions.nulls import fill_null
from starforge.plans.extract import OUTCOME_REPLACED, SHEET_KEY, route_sheets
from starforge.schemas import LONG, TEXT, make_schema
from starforge.sinks.merge_table import MergeOnReadTable
from starforge.sinks.tolerant import (
    get_valid_records,
    validate_lines,
    get_rejected_records,
)
from starforge.sources.workbooks import DECODED_SCHEMA, decode_workbooks, is_data_row
from starforge.streaming.job import StreamJob

logger = logging.getLogger(__name__)


class WorkbookIngest(StreamJob):
    """Maintains the latest version of each folder's sheets, regardless of arrival order."""

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        return [self._for_each_batch(source_df, "sheets", self._store)]

    def read(self) -> DataFrame:
        """Return the metadata and data rows of the current version of each sheet."""
        return self._sheets().read().filter(col("problem").isNull())

    def skipped(self) -> DataFrame:
        """Return the workbooks that were missing or unreadable."""
        skipped_df = self._sheets().unmerged().dropna(subset="problem")
        return skipped_df.select("workbook_id", "folder", "problem")

    def _store(self, workbooks_df: DataFrame, batch_id: int) -> None:
        committed_df = self._sheets().commit(decode_workbooks(workbooks_df), batch_id)
        if num_skipped := committed_df.filter(col("problem").isNotNull()).count():
            logger.warning(
                "Skipped %d missing or unreadable workbooks in batch %d",
                num_skipped,
                batch_id,
            )

    def _sheets(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark, f"{self.folder}/sheets", DECODED_SCHEMA, _drop_superseded_sheets
        )


def _drop_superseded_sheets(decoded: DataFrame) -> DataFrame:
    superseded_df = route_sheets(decoded.filter(~is_data_row())).filter(
        col("outcome") == OUTCOME_REPLACED
    )
    return decoded.join(superseded_df, SHEET_KEY, "anti")


def compute_sheet_sizes(sheets_df: DataFrame) -> DataFrame:
    """Count the data rows and non-null cells of each sheet stored by ``WorkbookIngest``."""
    return sheets_df.groupBy("folder", "table_name", "workbook_id").agg(
        count("row_no").alias("data_rows"),
        fill_null(F.sum(array_size(array_compact("cells"))), 0).alias("filled_cells"),
    )


class TolerantLoad(StreamJob):
    """Loads the CSV lines for a given file name into a typed table and quarantines invalid lines."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_name: str,
        schema: StructType,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._file_name = file_name
        self._schema = schema

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        validated_df = validate_lines(source_df, self._file_name, self._schema)
        return [
            self._append(get_valid_records(validated_df), "target"),
            self._append(
                get_rejected_records(validated_df, self._schema), "quarantine"
            ),
        ]

    def read(self) -> DataFrame:
        return self._appended(
            "target", StructType([StructField("line_id", LONG), *self._schema])
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection reason."""
        return self._appended(
            "quarantine", make_schema(line_id=LONG, csv_text=TEXT, reason=TEXT)
        )
