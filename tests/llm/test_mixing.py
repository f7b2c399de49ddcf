"""Test source mixing against a reference implementation of budget allocation."""

from collections import defaultdict
from random import Random

import pytest

from cohortwatch.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    with_source_targets,
)
from tests.llm.corpora import to_sorted_tuples, make_documents, random_sentence, split

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5)


def reference_budget_allocation(sizes, weights, config):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = config.budget * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: weight
            and remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source
            for source in uncapped_weights
            if targets[source] > config.max_repeats * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        capped_targets |= {
            source: config.max_repeats * sizes[source] for source in sources_over_cap
        }


@pytest.fixture(scope="module")
def rows():
    rng = Random(4)
    sources = ["hot"] * 6 + ["Zed", "a", "é", "😀", "￮", None]
    regular_rows = [
        (
            n,
            random_sentence(rng, rng.choice([5, 5, 90, 300, 2000])),
            rng.choice(sources),
        )
        for n in range(600)
    ]
    edge_cases = [
        (-1, None, "a"),
        (-2, "", "void"),
        (-3, " \x0b", "hot"),
        (None, "no id here", "a"),
    ]
    return (
        regular_rows
        + edge_cases
        + [
            (-4, random_sentence(rng, 50_000), "book"),
            *[(-5, "said three times", "hot")] * 3,
        ]
    )


def test_each_source_is_within_one_document_of_its_target(spark, rows):
    plan = plan_mix(make_documents(spark, rows), MIX_CONFIG).collect()
    assert to_sorted_tuples((row.doc_id, row.size) for row in plan) == to_sorted_tuples(
        (row[0], len(split(row[1]))) for row in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_budget_allocation(
        sizes,
        {source: MIX_CONFIG.weights[n % 3] for n, source in enumerate(sorted_sources)},
        MIX_CONFIG,
    )
    for source, source_rows in by_source.items():
        sampling_rate = targets[source] / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert all(
            abs(row.copies - sampling_rate) < 1 if row.size else row.copies == 0
            for row in source_rows
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - targets[source]
        ) <= max(row.size for row in source_rows)


def test_mix_replicates_rows_as_planned_regardless_of_order_and_partitioning(
    spark, rows
):
    documents_df = make_documents(spark, rows)
    planned_ids = [
        (row.doc_id,)
        for row in plan_mix(documents_df, MIX_CONFIG).collect()
        for _ in range(row.copies)
    ]
    mixed_df = mix_documents(
        make_documents(spark, rows[::-1]).repartition(5), MIX_CONFIG
    )
    assert mixed_df.columns == documents_df.columns and set(
        to_sorted_tuples(mixed_df)
    ) <= set(to_sorted_tuples(documents_df))
    assert to_sorted_tuples(mixed_df.select("doc_id")) == to_sorted_tuples(planned_ids)
    assert to_sorted_tuples(
        mix_documents(documents_df, MixConfig((3, 1, 2), 1.5, seed=1)).select("doc_id")
    ) != to_sorted_tuples(planned_ids)


@pytest.mark.parametrize("budget", [0.0, 0.3, 1.2, 5.0])
def test_redistributes_budget_by_named_weights_until_no_source_exceeds_cap(
    spark, budget
):
    sizes = {"a": 10, "b": 100, "c": 1000, None: 300, "unlisted": 50}
    weights = {"a": 5, "b": 2.5, "c": 1, None: 1}
    sizes_df = spark.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    targets = {
        row.source: row.target
        for row in with_source_targets(sizes_df, MixConfig(weights, budget)).collect()
    }
    assert targets == pytest.approx(
        reference_budget_allocation(
            sizes, weights | {"unlisted": 0}, MixConfig(weights, budget)
        )
    )


def test_empty_corpus_returns_empty_mix(spark):
    assert mix_documents(make_documents(spark, []), MIX_CONFIG).collect() == []
