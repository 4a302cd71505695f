"""Base class for streaming jobs: output and checkpoint locations, trigger and state store config."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starforge.session import get_preferred_settings, session_settings
from starforge.storage import list_names, read_text, write_marker

# Records may be corrected years later, so state never expires and must be kept off the JVM heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that updates tables under ``folder`` and resumes from checkpoints there.

    With an ``interval`` such as ``"5 minutes"``, the job runs until stopped. Without one, it
    processes all available data and terminates, which suits scheduled runs.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries on a stream of raw rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current stored output."""

    def run(self, source_df: DataFrame) -> None:
        """Start the job and await termination. If any query fails, all of them are stopped."""
        queries = self.start(source_df)
        try:
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _append(self, df: DataFrame, table_name: str) -> StreamingQuery:
        """Append each row exactly once; readers only see files from committed batches."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table_name}"
        )
        return self._launch(writer, table_name)

    def _appended(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table_name}")

    def _for_each_batch(
        self,
        df: DataFrame,
        table_name: str,
        write_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``write_batch``, which may receive a batch twice."""
        return self._launch(
            df.writeStream.outputMode("update").foreachBatch(write_batch), table_name
        )

    def _repeats_a_time(self, table_name: str, batch_id: int) -> bool:
        """Return whether an earlier batch had the same timestamp, e.g. after a clock rollback.

        Stateful deduplication uses the batch timestamp to identify new rows, so such a batch must
        also be checked against the stored rows.
        """
        offset_log = read_text(
            self.spark, f"{self.folder}/progress/{table_name}/offsets/{batch_id}"
        )
        timestamp_ms = json.loads(offset_log.splitlines()[1])["batchTimestampMs"]
        marker_dir = f"{self.folder}/batch_times/{table_name}/{timestamp_ms}"
        recorded_ids = list_names(self.spark, marker_dir)
        if not recorded_ids:
            write_marker(self.spark, f"{marker_dir}/{batch_id}")
        return any(int(recorded_id) != batch_id for recorded_id in recorded_ids)

    def _launch(self, writer: DataStreamWriter, table_name: str) -> StreamingQuery:
        # A query copies the session config at startup, so the overrides can be temporary.
        with session_settings(
            self.spark, get_preferred_settings(self.spark, _STATE_STORE_CONF)
        ):
            checkpoint_dir = f"{self.folder}/progress/{table_name}"
            return writer.trigger(**self._trigger).start(
                checkpointLocation=checkpoint_dir
            )
