"""Ranks, running totals and quantiles are exact on both the small-table and large-table code paths."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwatch.functions.literals import create_small_dataframe
from cohortwatch.operators import ranking
from cohortwatch.operators.quantiles import (
    QUARTILES,
    fill_with_medians,
    quantiles,
    with_rank_buckets,
)
from cohortwatch.schema import INT, NUMBER, TEXT, build_schema
from tests.support import assert_same_rows, to_sorted_rows, spark_settings

ROW_SCHEMA = build_schema(group=TEXT, value=NUMBER, id=INT)


def make_skewed_rows(size: int = 300) -> list[tuple]:
    """Generate rows where most share one group and a third share one value. Groups and values include nulls."""
    rng = random.Random(size)
    groups = ["hot"] * 6 + ["cold", "", None]
    return [
        (rng.choice(groups), rng.choice([5.0, rng.gauss(5, 1e3), None]), id)
        for id in range(size)
    ]


def test_running_totals(spark, at_any_size):
    rows = make_skewed_rows()
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: repr(row[0])), key=lambda row: row[0]
    ):
        sorted_rows = sorted(
            group_rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2])
        )
        amounts = [id for _, _, id in sorted_rows]
        expected += [
            (*row, sum(amounts[:index]), sum(amounts))
            for index, row in enumerate(sorted_rows)
        ]
    totals = ranking.running_totals(
        create_small_dataframe(spark, rows, ROW_SCHEMA),
        ["group"],
        ["value", "id"],
        ["id"],
    )
    assert_same_rows(
        to_sorted_rows(totals, *ROW_SCHEMA.names, "id_before", "id_total"), expected
    )


def test_running_totals_split_a_group_of_tied_values_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_UNSLICED_ROWS", 1000)
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 1000)
    df = spark.range(300_000).select(
        F.lit("all").alias("group"), F.lit(5.0).alias("value"), "id"
    )
    totals = ranking.running_totals(df, ["group"], ["value", "id"], ["id"])
    partition_counts = totals.groupBy(F.spark_partition_id()).agg(
        F.count("id_before").alias("rows")
    )
    # The data is so small that AQE would otherwise coalesce the partitions.
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert partition_counts.agg(F.max("rows")).first()[0] < 75_000
    assert totals.filter("id_before != id * (id - 1) / 2").isEmpty()


def test_quantiles(spark, at_any_size):
    rows = [*make_skewed_rows(), ("single", 1.5, -1), ("valueless", None, -2)]
    groups = {group for group, value, _ in rows if value is not None}
    expected = [
        (
            group,
            *np.quantile(
                [v for g, v, _ in rows if g == group and v is not None],
                [0.25, 0.5, 0.75],
            ),
        )
        for group in groups
    ]
    actual_df = quantiles(
        create_small_dataframe(spark, rows, ROW_SCHEMA), ["group"], "value", QUARTILES
    )
    assert_same_rows(to_sorted_rows(actual_df), expected)


def test_median_fill_averages_middle_values_and_leaves_all_null_column_unchanged(spark):
    values = [(1.0, None), (2.0, None), (3.0, None), (4.0, None), (None, None)]
    filled_df = fill_with_medians(
        create_small_dataframe(spark, values, build_schema(a=NUMBER, b=NUMBER)),
        ["a", "b"],
    )
    assert to_sorted_rows(filled_df) == [
        (value, None) for value in (1.0, 2.0, 2.5, 3.0, 4.0)
    ]


@pytest.mark.parametrize(
    ("values", "buckets"),
    [
        ([1.0, 2.0, 3.0, 4.0, 5.0, 6.0], [1, 1, 2, 3, 4, 4]),
        ([5.0, 5.0, 5.0, 10.0], [1, 1, 2, 2]),
        ([3.0, None, 1.0, 2.0], [3, None, 1, 2]),
        ([7.0, 7.0, 7.0], [1, 1, 1]),
        ([7.0], [1]),
        ([None], [None]),
    ],
)
def test_rank_buckets(spark, values, buckets):
    df = create_small_dataframe(
        spark, [("", value, id) for id, value in enumerate(values)], ROW_SCHEMA
    )
    bucketed_df = with_rank_buckets(df, ["value"], tie_break=["id"]).orderBy("id")
    assert [row.value_bucket for row in bucketed_df.collect()] == buckets


def test_deduplicate_keep_last_preserves_entire_row(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1.0, 1), ("a", None, 3), ("a", 2.0, 2), (None, 4.0, 4)],
        ROW_SCHEMA,
    )
    assert to_sorted_rows(ranking.deduplicate_keep_last(df, ["group"], ["id"])) == [
        ("a", None, 3),
        (None, 4.0, 4),
    ]
