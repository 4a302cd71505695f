"""Hash bucketing for key lookups that avoid a full table scan.

Each row is assigned a hash bucket of its key, and each file holds a sorted range of buckets.
Predicate pushdown then skips the Parquet files and pages that contain no requested bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

BUCKET_COL = "bucket"
NUM_BUCKETS = 4096


def with_bucket(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``bucket`` column computed from the hash of ``keys``."""
    return frame.withColumn(
        BUCKET_COL, pmod(xxhash64(*keys), lit(NUM_BUCKETS)).cast("int")
    )


def by_bucket(frame: DataFrame) -> DataFrame:
    """Repartition and sort by bucket for writing. Keys should be nearly unique to avoid skew."""
    num_files = min(
        NUM_BUCKETS, int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_id = (col(BUCKET_COL) * num_files / NUM_BUCKETS).cast("int")
    return frame.repartitionById(num_files, partition_id).sortWithinPartitions(
        BUCKET_COL
    )


def filter_by_buckets(stored_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the stored rows that may match a lookup key. Collects at most ``NUM_BUCKETS`` IDs."""
    buckets = [
        str(bucket) for bucket in lookup_df.agg(collect_set(BUCKET_COL)).first()[0]
    ]
    if 2 * len(buckets) > NUM_BUCKETS:
        return stored_df
    return (
        stored_df.filter(f"{BUCKET_COL} IN ({', '.join(buckets)})")
        if buckets
        else stored_df.limit(0)
    )
