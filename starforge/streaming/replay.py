"""Replay a stored table through a streaming job, for backfills or to test checkpoint recovery."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from starforge.session import session_settings
from starforge.sinks.files import get_overwrite_writer
from starforge.storage import (
    exists,
    list_names,
    make_folder,
    move,
    create_scratch_folder,
    write_marker,
)
from starforge.streaming.job import StreamJob

# Each open file buffers a row group, so beyond this limit tasks fall back to sort-based writes.
_MAX_OPEN_FILES = 8


def split_into_deliveries(
    df: DataFrame, num_deliveries: int, folder: str | None = None
) -> list[str]:
    """Split rows round-robin into up to ``num_deliveries`` Parquet folders and return their paths.

    If ``folder`` already holds a completed split, skip the write and return its remaining paths.
    """
    spark = df.sparkSession
    folder = folder or create_scratch_folder(spark, "deliveries")
    if not exists(spark, f"{folder}/_cut"):
        delivery_id = pmod(monotonically_increasing_id(), lit(num_deliveries))
        assigned_df = df.withColumn("delivery", delivery_id)
        # Spark sorts all of a task's remaining rows as soon as it has this many files open.
        max_writers = str(min(num_deliveries, _MAX_OPEN_FILES) + 1)
        with session_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": max_writers}
        ):
            get_overwrite_writer(assigned_df, folder).save(
                format="parquet", partitionBy="delivery"
            )
        write_marker(spark, f"{folder}/_cut")
    return _list_deliveries(spark, folder)


def replay(df: DataFrame, job: StreamJob, num_deliveries: int = 3) -> DataFrame:
    """Stream a whole table through a job in micro-batches and return the job's output.

    The job stops before the last delivery and then resumes from its checkpoint. Deliveries are
    stored alongside the checkpoint, keyed by a checksum of the input rows. A repeated or interrupted
    replay therefore delivers each row exactly once, while replaying a different table adds its rows.
    """
    spark = df.sparkSession
    checksum = _compute_checksum(df)
    input_dir = f"{job.folder}/replay/inbox"
    pending_paths = split_into_deliveries(
        df, num_deliveries, f"{job.folder}/replay/pending/{checksum}"
    )
    make_folder(spark, f"{input_dir}/{checksum}")
    paths = pending_paths + _list_deliveries(spark, f"{input_dir}/{checksum}")
    num_files = sum(
        name.endswith(".parquet") for path in paths for name in list_names(spark, path)
    )
    source_df = (
        spark.readStream.schema(df.schema)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=math.ceil(num_files / num_deliveries) or 1,
        )
        .parquet(input_dir)
    )
    for run_paths in (pending_paths[:-1], pending_paths[-1:]):
        for path in run_paths:
            move(
                spark,
                path,
                f"{input_dir}/{checksum}/delivery-{path.rpartition('=')[2]}",
            )
        job.run(source_df)
    return job.read()


def _list_deliveries(spark: SparkSession, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if name.startswith("delivery")
    ]


def _compute_checksum(df: DataFrame) -> str:
    row_count, hash_sum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(20)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
