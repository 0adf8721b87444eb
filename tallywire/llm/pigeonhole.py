"""Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle.

Partition the bits into m parts and give each a threshold of at least -1, with the thresholds summing to
radius - m + 1. Any two fingerprints within the radius are then within the threshold on at least one part
(Qin et al., 2018). This holds for any partitioning and any such thresholds, so the cost estimates in this module
affect only performance, never the result.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, lit, posexplode, shiftright

FINGERPRINT_BITS = 64
CELL_BITS = 16
_PROBE_ROWS = 1 << 18


def find_hamming_pairs(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return all pairs ``high > low`` of distinct ``fingerprint`` values that differ in at most ``radius`` bits.

    Thresholds are chosen per fingerprint to minimise the estimated cost. In a dense cluster of near-duplicates,
    where every part is expensive, a fingerprint probes all 64-bit values within the radius instead. This bounds
    its cost and avoids an all-pairs comparison within the cluster. A pair may be returned once per part.
    """
    count, cooccurrence = _compute_bit_statistics(fingerprints_df)
    parts = partition_bits_by_correlation(
        count, cooccurrence, _part_count(count, radius)
    )
    masks = [_to_bitmask(part) for part in parts] + [
        _to_bitmask(range(FINGERPRINT_BITS))
    ]
    keys = array(
        *(col("fingerprint").bitwiseAND(lit(mask).cast("bigint")) for mask in masks)
    )
    index_df = fingerprints_df.select(
        posexplode(keys).alias("part", "key"), col("fingerprint").alias("low")
    )
    cost_tables = _build_cost_tables(index_df, parts, count, radius)

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            estimates = np.stack(
                [
                    table[:, _hash_to_cell(values & mask)]
                    for table, mask in zip(cost_tables, masks)
                ]
            )
            thresholds, cost = allocate_thresholds(estimates)
            is_dense = cost > _hamming_ball_size(FINGERPRINT_BITS, radius)
            for part_id, part in enumerate(parts):
                for threshold in range(radius + 1):
                    yield from _generate_probes(
                        values[~is_dense & (thresholds[part_id] == threshold)],
                        part_id,
                        part,
                        threshold,
                    )
            yield from _generate_probes(
                values[is_dense], len(parts), range(FINGERPRINT_BITS), radius
            )

    probes_df = fingerprints_df.mapInArrow(
        generate_probe_batches, "part int, key bigint, high bigint"
    )
    high, low = col("high"), col("low")
    is_match = (high > low) & (bit_count(high.bitwiseXOR(low)) <= radius)
    return (
        probes_df.join(index_df, ["part", "key"]).where(is_match).select("high", "low")
    )


def partition_bits_by_correlation(
    count: int, cooccurrence: np.ndarray, n_parts: int
) -> list[list[int]]:
    """Partition the bits evenly into ``n_parts``, greedily adding the most correlated unassigned bit to each part.

    ``cooccurrence[i, j]`` is the number of fingerprints with both bits set. Grouping correlated bits makes some
    parts much more selective than others, which per-part thresholds can exploit.
    """
    means = np.diag(cooccurrence) / max(count, 1)
    stddevs = np.sqrt(means * (1 - means)).clip(1e-9)
    correlation = np.abs(
        cooccurrence / max(count, 1) - np.outer(means, means)
    ) / np.outer(stddevs, stddevs)
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for remaining_parts in range(n_parts, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            part.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        parts.append(sorted(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds, indexed by ``[part, query]``, and the total cost per query.

    Uses dynamic programming over the parts. ``costs[part, threshold + 1, query]`` covers thresholds from -1 to
    the radius. Each part consumes threshold + 1 units, and the total must equal the budget of radius + 1.
    """
    n_parts, n_thresholds, n_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for part in range(1, n_parts):
        candidates = [
            min_costs[budget::-1] + costs[part, : budget + 1]
            for budget in range(n_thresholds)
        ]
        backpointers.append(
            np.stack([candidate.argmin(axis=0) for candidate in candidates])
        )
        min_costs = np.stack([candidate.min(axis=0) for candidate in candidates])
    remaining_budget = np.full(n_queries, n_thresholds - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining_budget, np.arange(n_queries)])
        remaining_budget = remaining_budget - allocations[-1]
    return np.stack([remaining_budget, *reversed(allocations)]) - 1, min_costs[-1]


def _compute_bit_statistics(fingerprints_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the co-occurrence matrix of set bits."""

    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FINGERPRINT_BITS * FINGERPRINT_BITS + 1, np.int64)
        for batch in batches:
            bits = (
                (
                    batch["fingerprint"].to_numpy()[:, None]
                    >> np.arange(FINGERPRINT_BITS)
                )
                & 1
            ).astype(np.float64)
            counts += np.append(bits.T @ bits, len(bits)).astype(np.int64)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = _to_dense_counts(
        fingerprints_df.mapInArrow(count_bit_pairs, "cell bigint, count bigint"),
        FINGERPRINT_BITS * FINGERPRINT_BITS + 1,
    )
    return int(totals[-1]), totals[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)


def _to_dense_counts(counts_df: DataFrame, n_cells: int) -> np.ndarray:
    """Sum ``count`` by ``cell`` and collect the totals into a dense array of length ``n_cells``."""
    totals = counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["count"].to_numpy(), n_cells)


def _part_count(count: int, radius: int) -> int:
    """Return the part count that minimises probes plus random collisions. Larger corpora get fewer, wider parts."""

    def estimate_cost(n_parts: int) -> float:
        n_probes = sum(
            _hamming_ball_size(FINGERPRINT_BITS // n_parts, (radius - part) // n_parts)
            for part in range(n_parts)
        )
        return n_probes * (1 + count / 2 ** (FINGERPRINT_BITS // n_parts))

    return min(range(1, radius + 2), key=estimate_cost)


def _build_cost_tables(
    index_df: DataFrame, parts: list[list[int]], count: int, radius: int
) -> np.ndarray:
    """Estimate the number of probes plus candidates, indexed by ``[part, threshold + 1, cell]``.

    Keys are hashed into a fixed-size histogram. Any excess in a cell beyond random variation is attributed to a
    single hot key, and the rest is assumed to be uniformly distributed. The hash is linear under XOR, so the cell
    of a key with flipped bits can be derived from its original cell.
    """
    cells = np.arange(1 << CELL_BITS)
    folded = col("key").bitwiseXOR(shiftright("key", 2 * CELL_BITS))
    cell = folded.bitwiseXOR(shiftright(folded, CELL_BITS)).bitwiseAND(len(cells) - 1)
    entries_df = index_df.where(col("part") < len(parts)).select(
        (col("part") * len(cells) + cell).alias("cell"), lit(1).alias("count")
    )
    histograms = _to_dense_counts(entries_df, len(parts) * len(cells)).reshape(
        len(parts), -1
    )
    tables = np.zeros((len(parts), radius + 2, len(cells)), np.float32)
    for part, histogram, table in zip(parts, histograms, tables):
        expected_count = count / 2 ** len({bit % CELL_BITS for bit in part})
        probe_cost = (
            1
            + count / 2 ** len(part)
            + (histogram - expected_count - 4 * np.sqrt(expected_count)).clip(0)
        )
        for threshold in range(radius + 1):
            cell_masks, frequencies = np.unique(
                _hash_to_cell(_bit_flip_masks(part, threshold)), return_counts=True
            )
            table[threshold + 1] = sum(
                probe_cost[cells ^ mask] * frequency
                for mask, frequency in zip(cell_masks, frequencies)
            )
    return tables


def _generate_probes(
    values: np.ndarray, part_id: int, part, threshold: int
) -> Iterator[pa.RecordBatch]:
    """Yield all join keys within Hamming distance ``threshold`` of each value's key for ``part``."""
    if not len(values):
        return
    flip_masks = _bit_flip_masks(part, threshold)
    for chunk in np.array_split(
        values, min(len(values), len(values) * len(flip_masks) // _PROBE_ROWS + 1)
    ):
        keys = ((chunk & _to_bitmask(part))[:, None] ^ flip_masks).ravel()
        fingerprints = np.repeat(chunk, len(flip_masks))
        if len(part) == FINGERPRINT_BITS:
            keys, fingerprints = (
                keys[keys < fingerprints],
                fingerprints[keys < fingerprints],
            )
        yield pa.record_batch(
            {
                "part": np.full(len(keys), part_id, np.int32),
                "key": keys,
                "high": fingerprints,
            }
        )


def _bit_flip_masks(part, threshold: int) -> np.ndarray:
    return np.array(
        [
            _to_bitmask(bits)
            for size in range(threshold + 1)
            for bits in combinations(part, size)
        ],
        np.int64,
    )


def _to_bitmask(bits) -> int:
    """Return a signed 64-bit integer with the given ``bits`` set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _hash_to_cell(keys: np.ndarray) -> np.ndarray:
    folded = keys ^ (keys >> 2 * CELL_BITS)
    return (folded ^ (folded >> CELL_BITS)) & ((1 << CELL_BITS) - 1)


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(comb(n_bits, distance) for distance in range(radius + 1))
