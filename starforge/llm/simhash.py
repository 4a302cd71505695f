"""Near-duplicate detection with 64-bit SimHash fingerprints.

Texts are scanned once. Fingerprints are deduplicated before the similarity search, so exact
duplicates never generate candidate pairs. ``pigeonhole`` finds similar pairs of distinct
fingerprints, ``components`` clusters them, and the clusters are joined back on salted keys.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count, explode, lit, pmod

from starforge.llm.batches import map_texts
from starforge.llm.components import connected_components
from starforge.llm.corpus import document_key, filter_by_document_keys, sanitize_text
from starforge.llm.pigeonhole import find_similar_pairs
from starforge.storage import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Maximum number of salted join keys per fingerprint or component.
SALT_BUCKETS = 4096

_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text`` as a long: the bits set in over half of the shingle hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. Each shingle is hashed as the
    XXH64 of its space-joined words and weighted by frequency. Text shorter than ``shingle_words``
    forms a single shingle, and text with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary()).to_pylist()
        fingerprints = b"".join(
            _majority_bits(_iter_shingles(text, shingle_words)) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return map_texts(lambda: fingerprint_batch, "long", sanitize_text())


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per document.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the document's connected component, and is null only if
    all its ids are null. Null and blank texts have fingerprint 0 and are matched like any other.
    Duplicate rows are counted separately. Other input columns are ignored.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    distinct_df = _with_components(fingerprints_df, max_distance).withColumn(
        "spread", _salt("fingerprint")
    )
    components_df = distinct_df.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
        collect_set("spread").alias("spread"),
    )
    components_df = components_df.withColumn("spread", explode("spread"))
    labeled_df = distinct_df.join(components_df, ["component", "spread"])
    return (
        fingerprints_df.withColumn("salt", _salt("key"))
        .join(labeled_df.withColumn("salt", explode("salts")), ["fingerprint", "salt"])
        .select("key.doc_id", "fingerprint", "component_id", "component_size")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text.
    """
    distinct_df = _with_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return filter_by_document_keys(
        docs, distinct_df.groupBy("component").agg(F.min("first")).drop("component")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    columns = document_key().alias("key"), simhash_fingerprint(shingle_words).alias(
        "fingerprint"
    )
    return stage(docs.select(*columns), "fingerprints")


def _with_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``first`` key, ``copies``, ``salts`` and ``component`` per ``fingerprint``."""
    grouped_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("first"),
        count("*").alias("copies"),
        collect_set(_salt("key")).alias("salts"),
    )
    distinct_df = stage(grouped_df, "distinct")
    components_df = connected_components(find_similar_pairs(distinct_df, max_distance))
    joined_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))


def _salt(column: str) -> Column:
    return pmod(F.hash(column), lit(SALT_BUCKETS))


def _iter_shingles(text: bytes, size: int) -> Iterator[bytes]:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(size, len(words)))
    )
    return map(b" ".join, zip(*shifted_words))


def _majority_bits(shingles: Iterator[bytes]) -> bytes:
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(batch)
    return np.packbits(2 * bit_counts > num_hashes).tobytes()
