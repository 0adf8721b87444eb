"""Tests for SimHash fingerprints, pigeonhole search and near-duplicate clustering."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallywire.llm import pigeonhole
from tallywire.llm.components import find_connected_components
from tallywire.llm.corpus import read_corpus
from tallywire.llm.queries import simhash_components
from tallywire.llm.simhash import drop_near_duplicates
from tests.llm.corpora import (
    to_multiset,
    read_stored_documents,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(corpus: str) -> list[tuple]:
    docs = [
        (doc["doc_id"], reference_fingerprint(doc["text"]))
        for doc in read_stored_documents(corpus)
    ]
    clusters = {fingerprint: {fingerprint} for _, fingerprint in docs}
    for left, right in combinations(clusters, 2):
        if (left ^ right).bit_count() <= 2:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (i for i, fp in docs if fp in clusters[fingerprint] and i is not None),
                default=None,
            ),
        )
        for doc_id, fingerprint in docs
    ]


def test_clusters_match_all_pairs_comparison(spark, corpus):
    assert to_multiset(simhash_components(spark, corpus)) == to_multiset(
        reference_groups(corpus)
    )


def test_deduplication_keeps_one_row_per_cluster(spark, odd):
    docs_df = with_conflicting_columns(read_corpus(spark, odd))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, 1) == to_multiset(
        [row for row in set(reference_groups(odd)) if row[0] == row[2]], 1
    )


@pytest.mark.parametrize("radius, parts", [(0, 1), (2, 2), (2, 3), (3, 3)])
def test_finds_all_hamming_pairs_in_skewed_data(spark, monkeypatch, radius, parts):
    monkeypatch.setattr(pigeonhole, "_part_count", lambda *_: parts)
    rng = random.Random(radius)

    def sample_neighbours(centre: int, bits: range, count: int) -> set[int]:
        return {
            centre ^ sum(1 << b for b in rng.sample(bits, rng.randint(0, 5)))
            for _ in range(count)
        }

    values = sample_neighbours(rng.getrandbits(64), range(0, 64, 3), 9000)
    values = values.union(
        *(sample_neighbours(rng.getrandbits(64), range(64), 6) for _ in range(300))
    )
    values = np.array(sorted(values), np.uint64).view(np.int64)
    expected = {
        (high, low)
        for high in values.tolist()
        for low in values[
            (np.bitwise_count((values ^ high).view(np.uint64)) <= radius)
            & (values < high)
        ].tolist()
    }
    pairs = pigeonhole.find_hamming_pairs(
        spark.createDataFrame(pa.table({"fingerprint": values})), radius
    ).toArrow()
    assert set(zip(pairs["high"].to_pylist(), pairs["low"].to_pylist())) == expected


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(4, 5, 50)).cumsum(axis=1)
    thresholds, total_costs = pigeonhole.allocate_thresholds(costs)
    feasible = [
        allocation
        for allocation in product(range(-1, 4), repeat=4)
        if sum(allocation) == 3 - 4 + 1
    ]
    for query in range(50):
        allocation_costs = {
            allocation: sum(
                costs[part, t + 1, query] for part, t in enumerate(allocation)
            )
            for allocation in feasible
        }
        assert tuple(thresholds[:, query]) == min(
            allocation_costs, key=allocation_costs.get
        )
        assert total_costs[query] == pytest.approx(min(allocation_costs.values()))


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (500, 2))[:, np.arange(64) % 2]
    assert sorted(pigeonhole.partition_bits_by_correlation(500, bits.T @ bits, 2)) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]


def test_chain_and_star_components_resolve_to_minimum_node(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        [900, leaf] for leaf in range(100, 400)
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "high bigint, low bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [900, *range(101, 400)], 100
    )
