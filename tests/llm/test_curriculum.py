"""Tests for mixing sources by weight and schedule."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallywire.llm.curriculum import (
    TrainingBudget,
    round_robin_recipe,
    plan_mix,
    to_training_order,
)
from tallywire.llm.queries import curriculum_mix
from tallywire.session import SHUFFLE_PARTITIONS_CONF, overridden
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    generate_text,
    read_stored_documents,
)


def reference_allocation(sizes: dict) -> dict:
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        uncapped, remaining_budget = weights.keys() - capped.keys(), sum(
            sizes.values()
        ) - sum(capped.values())
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= over_cap


def make_documents_with_source(spark, count: int, source_expr: str):
    return make_documents(
        spark, [generate_text(seed, 5) for seed in range(count)]
    ).withColumn("source", expr(source_expr))


def test_each_source_is_sampled_within_half_a_document_of_target(spark, corpus):
    docs = [
        (d["doc_id"], len((d["text"] or "").encode().split()), d["source"])
        for d in read_stored_documents(corpus)
    ]
    sizes = {
        source: sum(size for _, size, doc_source in docs if doc_source == source)
        for _, _, source in docs
    }
    targets = reference_allocation(sizes)
    rows = curriculum_mix(spark, corpus).collect()
    assert to_multiset(
        [(r.doc_id, r.size, r.source_size, round(r.target, 4)) for r in rows]
    ) == to_multiset(
        [
            (doc_id, size, sizes[source], round(targets[source], 4))
            for doc_id, size, source in docs
        ]
    )
    source_by_doc = {(doc_id, size): source for doc_id, size, source in docs}
    sampled_sizes = Counter()
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_sizes[source_by_doc[row.doc_id, row.size]] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for _, size, doc_source in docs if doc_source == source) / 2
            + 1e-6
        )


def test_document_positions_follow_source_schedules(spark):
    recipe = round_robin_recipe([(1, (1, 0)), (1, (0, 0, 1, 1, 0)), (2, (1, 1))])
    cdfs = {0: lambda t: 2 * t - t * t, 2: lambda t: t}
    cdfs[1] = (
        lambda t: np.interp(
            np.linspace(0, t, 2001), np.linspace(0, 1, 5), (0, 0, 1, 1, 0)
        ).mean()
        * t
        * 2
    )
    docs_df = make_documents_with_source(spark, 600, "doc_id % 3")
    ordered_df = to_training_order(plan_mix(docs_df, recipe))
    rows = ordered_df.collect()
    assert ordered_df.columns == docs_df.columns
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    for source, count in {0: 150, 1: 150, 2: 300}.items():
        cdf_values = [
            cdfs[source](row.position) for row in rows if row.source == source
        ]
        assert cdf_values == pytest.approx((np.arange(count) + 0.5) / count, abs=1e-3)


def test_training_order_is_independent_of_shuffle_partitions(spark):
    def collect_training_order(num_partitions: int) -> list:
        with overridden(spark, {SHUFFLE_PARTITIONS_CONF: str(num_partitions)}):
            plan_df = plan_mix(
                make_documents_with_source(spark, 200, "doc_id < 10"),
                round_robin_recipe([(1, (1, 2))]),
                columns=["doc_id"],
            )
            return to_training_order(plan_df).collect()

    assert collect_training_order(8) == collect_training_order(13)


def test_oversized_budget_repeats_nonzero_weight_sources_for_max_epochs(spark):
    plan_df = plan_mix(
        make_documents_with_source(spark, 20, "doc_id % 2"),
        round_robin_recipe([(0, (1, 1)), (1, (1, 1))]),
        TrainingBudget(9, max_epochs=2),
    )
    assert to_multiset(plan_df.select("doc.source", F.size("positions"))) == {
        (0, 0): 10,
        (1, 2): 10,
    }
