"""Test bucket anchor assignment against a dictionary-based reference implementation."""

from collections import defaultdict

import numpy as np
import pytest

from cohortwatch.llm import buckets
from cohortwatch.llm.arrays import flatten_lists
from tests.llm.corpora import to_sorted_tuples
from tests.support import spark_settings


@pytest.mark.parametrize("shard_entries", [buckets.SHARD_ENTRIES, 20])
def test_anchor_is_min_item_of_each_shared_bucket(spark, monkeypatch, shard_entries):
    def extract_bucket_keys(batch):
        yield batch["item"].to_numpy(), flatten_lists(batch["keys"])[0].reshape(-1, 3)

    rng = np.random.default_rng(31)
    items = [
        -(2**63),
        2**63 - 1,
        7,
        7,
        7,
        *rng.integers(-(10**12), 10**12, 595).tolist(),
    ]
    # The three hash tables have two very large buckets, many small buckets, and mostly singletons, respectively.
    keys = rng.integers([0, 10, 1000], [2, 400, 10**6], (600, 3)).tolist()
    items_by_key = defaultdict(list)
    for item, item_keys in zip(items, keys):
        for key in item_keys:
            items_by_key[key].append(item)
    expected = [
        (item, min(members))
        for members in items_by_key.values()
        if len(members) > 1
        for item in members
    ]

    monkeypatch.setattr(buckets, "SHARD_ENTRIES", shard_entries)
    items_df = spark.createDataFrame(
        list(zip(items, keys)), "item long, keys array<long>"
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "41"}):
        assert to_sorted_tuples(
            buckets.assign_bucket_anchors(items_df, extract_bucket_keys, 1800)
        ) == to_sorted_tuples(expected)
