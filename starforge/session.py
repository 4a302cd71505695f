"""Spark session creation and utilities.

Job results do not depend on the session configuration. The defaults here only tune performance.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CONCURRENT_JOBS = 8

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Joins on hot course or student keys rely on AQE to split skewed partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording each expression's Python call site doubles the Py4J calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Jobs share their cleaning steps, so cache the generated code and reuse it across streams too.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# For data that fits on one machine, where Spark's default sizes would leave most cores idle.
_LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# Narrow rows take about 20 times their compressed size in hash tables and sort buffers.
SMALL_TASK_BYTES = 16 * 2**20
_MAX_SHUFFLE_PARTITIONS = 20_000
_TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value set by ``spark-submit``."""
    builder = SparkSession.builder.appName("starforge").config(
        map=_DEFAULTS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_preferred_settings(spark).items():
        spark.conf.set(key, value)
    return spark


def get_preferred_settings(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the session's recommended settings plus ``more``, excluding keys already set."""
    preferred = dict(more or {})
    if is_single_process(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        preferred |= _LOCAL_DEFAULTS | {"spark.sql.shuffle.partitions": cores}
    return {
        key: value
        for key, value in preferred.items()
        if spark.conf.get(key, None) is None
    }


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM (local mode)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(frame: DataFrame) -> Iterator[None]:
    """Cap partition sizes in a ``with`` block, so the task count scales with ``frame``'s input.

    Use this when grouping by high-cardinality keys, where a task holds its entire input in memory.
    Settings that already produce smaller tasks are left unchanged.
    """
    spark = frame.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: min(parse_bytes(spark.conf.get(key)), SMALL_TASK_BYTES)
        for key in _TASK_SIZE_KEYS
    }
    current_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    # Shuffle data is about three times the size of the source Parquet files.
    target_partitions = min(
        3 * _get_largest_input_bytes(frame) // SMALL_TASK_BYTES, _MAX_SHUFFLE_PARTITIONS
    )
    if target_partitions > int(current_partitions):
        overrides[_INITIAL_PARTITIONS_KEY] = target_partitions
    with session_settings(spark, {key: str(value) for key, value in overrides.items()}):
        yield


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` overridden, leaving the original session unchanged."""
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, job: Callable[..., Result], items: Iterable
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that small jobs can use idle executors.

    Results are returned in input order. The first failure is raised after the jobs that had
    already started have finished.
    """
    with started_concurrently(spark, job, items) as futures:
        return [future.result() for future in futures]


@contextmanager
def started_concurrently(
    spark: SparkSession, job: Callable[..., Result], items: Iterable
) -> Iterator[list[Future]]:
    """Submit ``job`` for each item. On exit, wait for running jobs and cancel pending ones."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrap per item so each job gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            yield futures
        finally:
            pool.shutdown(cancel_futures=True)


def _get_largest_input_bytes(frame: DataFrame) -> int:
    """Return the size in bytes of the largest source relation that ``frame`` reads."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (node for node in nodes if node.nodeName() == "LogicalRelation")
    sizes = (node.relation().sizeInBytes() for node in relations)
    # A relation of unknown size reports Long.MaxValue.
    return max((size for size in sizes if size < 2**63 - 1), default=0)
