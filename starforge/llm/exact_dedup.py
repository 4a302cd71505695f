"""Sort-based exact deduplication, using only DataFrame operations.

The normalised content is range-partitioned using boundaries drawn from a sample. Each partition is
sorted, spilling to disk if needed, and every row is compared in full with the previous one, so hash
collisions cannot affect equality. The texts are shuffled once.

A boundary may fall inside a duplicate group, which spreads heavily skewed groups across tasks.
Such a group has a top-ranked row in each of its partitions, and only those rows are merged later.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    get,
    lag,
    length,
    lit,
    lpad,
    replace,
    rpad,
    sha2,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from starforge.llm.corpus import sanitize_text
from starforge.storage import stage

# Characters removed during normalisation.
ASCII_WHITESPACE = "\x20\x09\x0a\x0b\x0c\x0d"

SAMPLES_PER_RANGE = 64
MAX_SAMPLES = 1_000_000

# A range key is a hex string: the content prefix, the content hash, then the doc_id hash.
_PREFIX_BYTES = 16
_CONTENT_KEY_LENGTH = 2 * _PREFIX_BYTES + 16


def find_exact_duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank
    texts form one group. The row with the most code points is kept, with ties broken by smallest
    id, nulls last. Exactly one row per group is ``kept``, even when entire rows are duplicated.
    The digest is computed on the normalised text. Other input columns are ignored.

    ``ranges`` is the target number of range partitions. It defaults to
    ``spark.sql.shuffle.partitions`` and does not affect the result.
    """
    marked_df = _mark_group_starts(_partition_by_range(docs, ranges)).select(
        *("range", "place", "leads", "doc_id", "rank"),
        sha2("content", 256).alias("text_sha256"),
        when(col("leads") & col("divided"), col("content")).alias("content"),
    )
    range_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    numbered_df = marked_df.withColumn("run", count_if("leads").over(range_window))
    runs_df = stage(
        numbered_df.withColumns(
            {
                "rank": F.min("rank").over(run_window),
                "size": count("*").over(run_window),
            }
        ),
        "runs",
    )
    content_window = Window.partitionBy("content")
    # Small enough to broadcast: only the first and last group of a range can cross a boundary.
    boundary_groups_df = runs_df.filter(col("content").isNotNull()).select(
        "range",
        "run",
        F.min("rank").over(content_window).alias("best"),
        F.sum("size").over(content_window).alias("total"),
        (F.row_number().over(content_window.orderBy("rank", "range")) == 1).alias(
            "wins"
        ),
    )
    return runs_df.join(broadcast(boundary_groups_df), ["range", "run"], "left").select(
        "doc_id",
        coalesce("best", "rank")["doc_id"].alias("keep_id"),
        coalesce("total", "size").alias("group_size"),
        (col("leads") & coalesce("wins", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Return the rows ``find_exact_duplicates`` keeps, with all input columns regardless of name."""
    partitioned_df = _partition_by_range(docs, ranges)
    # Recomputing the normalised content is cheaper than shuffling it alongside the text.
    marked_df = _mark_group_starts(
        partitioned_df.withColumn("content", _normalize_content("row.text"))
    )
    first_rows_df = marked_df.filter("leads")
    row_number = F.row_number().over(
        Window.partitionBy("content").orderBy("rank", "range")
    )
    boundary_rows_df = (
        first_rows_df.filter("divided")
        .withColumn("turn", row_number)
        .filter(col("turn") == 1)
    )
    return (
        first_rows_df.filter(~col("divided"))
        .select("row.*")
        .union(boundary_rows_df.select("row.*"))
    )


def _normalize_content(column: str = "text") -> Column:
    return reduce(replace, map(lit, ASCII_WHITESPACE), sanitize_text(column)).cast(
        "binary"
    )


def _range_key() -> Column:
    """Build a key that sorts by content prefix and keeps duplicates adjacent, salted by doc_id."""
    prefix = rpad(F.hex(substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0")
    hashes = (lpad(F.hex(xxhash64(name)), 16, "0") for name in ("content", "doc_id"))
    return concat(prefix, *hashes).alias("key")


def _sample_range_bounds(docs: DataFrame, ranges: int) -> list[str]:
    """Return evenly spaced range keys from a sample capped at roughly ``MAX_SAMPLES`` rows."""
    samples_per_range = max(1, min(SAMPLES_PER_RANGE, MAX_SAMPLES // ranges))
    sample_df = docs.sample(
        min(1.0, samples_per_range * ranges / max(1, docs.count())), seed=0
    )
    keys_df = sample_df.select("doc_id", _normalize_content().alias("content")).select(
        _range_key()
    )
    keys = sorted(row.key for row in keys_df.collect())
    ranges = min(ranges, len(keys) // (samples_per_range // 2 + 1))
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)})


def _partition_by_range(docs: DataFrame, ranges: int | None) -> DataFrame:
    """Repartition by ``range``, flagging rows that share a boundary's content as ``divided``."""
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _sample_range_bounds(docs, ranges)
    # Element i is the inclusive lower bound of range i.
    lower_bounds = split(lit(",".join(["", *bounds])), ",")
    steps = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])
    binary_search = aggregate(
        steps,
        lit(0),
        lambda idx, step: when(
            get(lower_bounds, idx + step) <= col("key"), idx + step
        ).otherwise(idx),
    )
    content_key = substring("key", 1, _CONTENT_KEY_LENGTH)
    on_boundary = exists(
        array("range", col("range") + 1),
        lambda idx: get(lower_bounds, idx).startswith(content_key),
    )
    rank = struct(
        (-length(sanitize_text())).alias("brevity"),
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("spacing"),
    )
    normalized_df = docs.select(
        struct("*").alias("row"),
        "doc_id",
        rank.alias("rank"),
        _normalize_content().alias("content"),
    )
    return (
        normalized_df.select("*", _range_key())
        .withColumn("range", binary_search)
        .withColumn("divided", coalesce(on_boundary, lit(False)))
        .repartitionById(len(bounds) + 1, "range")
    )


def _mark_group_starts(partitioned_df: DataFrame) -> DataFrame:
    """Sort each range and set ``leads`` on rows whose content differs from the previous row's."""
    window = Window.partitionBy("range").orderBy("content", "rank")
    is_group_start = ~lag("content").over(window).eqNullSafe(col("content"))
    return partitioned_df.withColumns(
        {"leads": is_group_start, "place": F.row_number().over(window)}
    )
