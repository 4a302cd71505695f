"""Shared storage utilities for scratch folders, staged intermediate results and marker files.

All paths are Hadoop paths, so local file systems, HDFS and object stores are supported.
"""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from starforge.session import is_single_process, small_tasks

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors, as set by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset, in which case a temporary folder is used.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_single_process(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-"))
    return context.getCheckpointDir()


def generate_temp_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared root."""
    return f"{get_shared_root(spark)}/starforge/{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder for intermediate data that is deleted when the application exits."""
    folder = generate_temp_path(spark, label)
    make_folder(spark, folder)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return folder


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` as Parquet in shared storage and return a scan of the files.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, label)
    frame.write.mode("append").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def stage_in_small_tasks(frame: DataFrame, label: str) -> DataFrame:
    """Stage ``frame`` using small tasks, so per-task memory does not grow with the input size."""
    with small_tasks(frame):
        return stage(frame, label)


def stage_and_count(
    frame: DataFrame, label: str, condition: Column
) -> tuple[DataFrame, int]:
    """Stage ``frame`` and count the rows that match ``condition`` in the same pass."""
    observation = Observation()
    staged_df = stage(
        frame.observe(observation, count_if(condition).alias("rows")), label
    )
    return staged_df, observation.get["rows"]


def stage_in_buckets(frame: DataFrame, label: str, key: str) -> DataFrame:
    """Stage ``frame`` bucketed by ``key``, so aggregations and joins on that key avoid a shuffle.

    Each task writes one file per bucket it has rows for, so this suits tables with few, large rows.
    """
    spark = frame.sparkSession
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(config_key)) for config_key in config_keys)
    table = f"starforge_{uuid.uuid4().hex}"
    folder = qualify_path(spark, create_scratch_folder(spark, label))
    frame.write.bucketBy(num_buckets, key).saveAsTable(
        table, "parquet", "append", path=folder
    )
    # Bucketing metadata requires a catalog table. After the drop, the resolved plan retains the
    # bucket spec and the external table's files remain.
    staged_df = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return staged_df


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark's file sources report it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Concatenate in the JVM: a long-lived table has too many marker files for one Py4J call each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. Fails if the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
