"""Hamming distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds
sum to d - m + 1. Two fingerprints within distance d are then within the threshold in at least one
partition (Qin et al., 2018). Any such allocation finds every pair, so each fingerprint uses the one
with the lowest estimated cost. To handle skew, a partition where its bucket is large can be skipped
with a threshold of -1, in exchange for a wider search in another partition.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, lit, pmod, posexplode

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16

# Each partition's bucket sizes are counted in a fixed-size histogram. A prime mixes all key bits.
HISTOGRAM_CELLS = 262_139

_PROBE_BATCH_SIZE = 1 << 20
_ROW_BATCH_SIZE = 1 << 14


class BitPartition(NamedTuple):
    """A subset of fingerprint ``bits`` and its estimated bucket sizes, indexed by histogram cell."""

    bits: tuple[int, ...]
    bucket_sizes: np.ndarray


def find_similar_pairs(
    fingerprints: DataFrame, distance: int, num_parts: int | None = None
) -> DataFrame:
    """Find all pairs ``a < b`` within ``distance`` bits in a materialised table of distinct fingerprints.

    ``num_parts``, the number of bit partitions, affects only performance. By default it decreases
    as the table grows, so that join keys stay long enough to be selective.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    fingerprints = fingerprints.select("fingerprint")
    num_rows = fingerprints.count()
    num_parts = num_parts or choose_partition_count(num_rows, distance)
    bit_groups = group_correlated_bits(
        _bit_correlation(fingerprints, num_rows), num_parts
    )
    keys = array(
        *(col("fingerprint").bitwiseAND(int(_bit_mask(bits))) for bits in bit_groups)
    )
    index = fingerprints.select(
        posexplode(keys).alias("part", "key"), col("fingerprint").alias("b")
    )
    layout = list(
        map(
            BitPartition,
            bit_groups,
            _estimate_bucket_sizes(index, bit_groups, num_rows),
        )
    )
    probes = fingerprints.mapInArrow(
        partial(_generate_probes, layout=layout, distance=distance),
        "part int, key long, a long",
    )
    # Force a sort-merge join: the planner cannot estimate the probe count and might broadcast them.
    candidates = probes.join(index.hint("merge"), ["part", "key"])
    a, b = col("a"), col("b")
    verified = candidates.filter((a < b) & (bit_count(a.bitwiseXOR(b)) <= distance))
    return verified.select(a, b).distinct()


def choose_partition_count(num_rows: int, distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly distributed fingerprints."""

    def estimate_cost(num_parts: int) -> float:
        width = FINGERPRINT_BITS // num_parts
        thresholds = [(distance - part) // num_parts for part in range(num_parts)]
        num_probes = sum(
            math.comb(width, flips)
            for limit in thresholds
            for flips in range(limit + 1)
        )
        return num_parts * PROBE_COST + num_probes * (PROBE_COST + num_rows / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    correlation: np.ndarray, num_parts: int
) -> list[tuple[int, ...]]:
    """Split the bits into evenly sized groups, greedily adding the most correlated bit to each."""
    affinity = np.abs(correlation)
    np.fill_diagonal(affinity, 0)
    unassigned = list(range(len(affinity)))
    groups = []
    for remaining in range(num_parts, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining):
            scores = affinity[np.ix_(unassigned, group or unassigned)]
            group.append(
                unassigned.pop(
                    int(np.argmax(scores.sum(axis=1) if group else scores.max(axis=1)))
                )
            )
        groups.append(tuple(sorted(group)))
    return groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds by partition and query, and each query's total cost.

    ``costs[p, t + 1, q]`` is the cost of threshold t in partition p for query q, with t from -1 to
    the distance. Dynamic programming allocates distance + 1 units, where threshold t uses t + 1.
    """
    num_parts, num_options, num_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for part in range(1, num_parts):
        candidate_costs = [
            min_costs[units::-1] + costs[part, : units + 1]
            for units in range(num_options)
        ]
        backpointers.append(np.array([cost.argmin(axis=0) for cost in candidate_costs]))
        min_costs = np.array([cost.min(axis=0) for cost in candidate_costs])
    units = np.zeros((num_parts, num_queries), np.int64)
    units[0] = num_options - 1
    for part in range(num_parts - 1, 0, -1):
        units[part] = backpointers[part - 1][units[0], np.arange(num_queries)]
        units[0] -= units[part]
    return units - 1, min_costs[-1]


def choose_thresholds(
    fingerprints: np.ndarray, layout: Sequence[BitPartition], distance: int
) -> np.ndarray:
    """Choose each fingerprint's thresholds from its estimated probes and candidates per partition."""
    costs = np.full((len(layout), distance + 2, len(fingerprints)), np.inf)
    costs[:, 0] = 0
    min_cost = np.full(len(fingerprints), np.inf)
    for flips in range(distance + 1):
        for partition, cost in zip(layout, costs, strict=True):
            bound = cost[flips] + PROBE_COST * math.comb(len(partition.bits), flips)
            # Prune thresholds whose probes alone cost more than the best allocation so far.
            for rows, keys in _iter_probe_keys(
                fingerprints, np.flatnonzero(bound < min_cost), partition, flips
            ):
                num_candidates = partition.bucket_sizes[keys % HISTOGRAM_CELLS].sum(
                    axis=1
                )
                cost[flips + 1, rows] = bound[rows] + num_candidates
        thresholds, min_cost = allocate_thresholds(costs)
    return thresholds


def _generate_probes(
    batches: Iterator[pa.RecordBatch], layout: Sequence[BitPartition], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for part, thresholds in enumerate(
            choose_thresholds(fingerprints, layout, distance)
        ):
            for flips in range(distance + 1):
                query_rows = np.flatnonzero(thresholds >= flips)
                for rows, keys in _iter_probe_keys(
                    fingerprints, query_rows, layout[part], flips
                ):
                    part_ids = np.full(keys.size, part, np.int32)
                    queries = np.repeat(fingerprints[rows], keys.shape[1])
                    yield pa.record_batch(
                        {"part": part_ids, "key": keys.reshape(-1), "a": queries}
                    )


def _iter_probe_keys(
    fingerprints: np.ndarray, rows: np.ndarray, partition: BitPartition, flips: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of ``rows`` with all keys that differ from each row's key in exactly ``flips`` bits."""
    if not len(rows) or flips > len(partition.bits):
        return
    flip_masks = np.array(
        [_bit_mask(bits) for bits in combinations(partition.bits, flips)]
    )
    for chunk in np.array_split(
        rows, math.ceil(len(rows) * len(flip_masks) / _PROBE_BATCH_SIZE)
    ):
        yield chunk, (
            fingerprints[chunk, None] & _bit_mask(partition.bits)
        ) ^ flip_masks


def _bit_mask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _bit_correlation(fingerprints: DataFrame, num_rows: int) -> np.ndarray:
    """Compute the correlation matrix of the bit positions over all fingerprints."""
    partial_counts = fingerprints.mapInArrow(_count_bit_pairs, "cell long, both double")
    pair_counts = (
        partial_counts.groupBy("cell").agg(F.sum("both").alias("both")).toArrow()
    )
    joint_probs = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    joint_probs.put(
        pair_counts["cell"].to_numpy(),
        pair_counts["both"].to_numpy() / max(1, num_rows),
    )
    means = np.diag(joint_probs)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    return (joint_probs - np.outer(means, means)) / np.outer(stddevs, stddevs)


def _count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair_counts = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for start in range(0, len(fingerprints), _ROW_BATCH_SIZE):
            chunk = fingerprints[start : start + _ROW_BATCH_SIZE, None]
            bits = (chunk >> np.arange(FINGERPRINT_BITS) & 1).astype(float)
            pair_counts += bits.T @ bits
    yield pa.record_batch(
        {"cell": np.arange(pair_counts.size), "both": pair_counts.reshape(-1)}
    )


def _estimate_bucket_sizes(
    index: DataFrame, bit_groups: Sequence[Sequence[int]], num_rows: int
) -> np.ndarray:
    """Estimate sizes per partition and cell as the count above noise, floored at the uniform size."""
    cell = pmod("key", lit(HISTOGRAM_CELLS)).alias("cell")
    counts = index.groupBy("part", cell).count().toArrow()
    histogram = np.zeros((len(bit_groups), HISTOGRAM_CELLS), np.float32)
    histogram[counts["part"].to_numpy(), counts["cell"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    median = np.median(histogram, axis=1, keepdims=True)
    uniform_size = np.array(
        [[num_rows / 2 ** len(bits)] for bits in bit_groups], np.float32
    )
    return np.maximum(
        histogram - median - 4 * np.sqrt(median * (1 + uniform_size)), uniform_size
    )
